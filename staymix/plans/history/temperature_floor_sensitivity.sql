WITH counted AS (
    SELECT floor_c::DOUBLE AS floor_c, hotel_id, $counters
    FROM typed_bookings b
    JOIN hotel_weather w ON w.id = b.hotel_id AND wthr_date = srch_ci
    JOIN range(-10, 21, 5) floors(floor_c) ON avg_tmpr_c > floor_c
    WHERE side = 'history' AND event_time IS NOT NULL
    GROUP BY 1, 2
),
leaders AS (SELECT *, $most_popular AS leader FROM counted)
SELECT *, $most_popular AS most_popular_stay_type
FROM (
    SELECT floor_c, count(*) AS hotels, count(*) FILTER (leader <> usual_leader) AS hotels_changed,
           sum(COLUMNS('cnt_.*'))::BIGINT
    FROM leaders LEFT JOIN (SELECT hotel_id, leader AS usual_leader FROM leaders WHERE floor_c = 0) USING (hotel_id)
    GROUP BY floor_c
)
