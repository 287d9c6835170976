WITH unmatched AS (
    SELECT hotel_id, check_in, count(*) AS bookings, count(event_time) AS timed
    FROM typed_bookings b ANTI JOIN hotel_weather w ON w.id = b.hotel_id AND wthr_date = srch_ci
    WHERE side IS NOT NULL
    GROUP BY ALL
),
surroundings AS (
    SELECT hotel_id, check_in, bookings, timed,
           check_in - max(day) FILTER (day <= check_in) AS step,
           min(day) FILTER (day >= check_in) - max(day) FILTER (day <= check_in) AS span,
           arg_max(avg_tmpr_c, day) FILTER (day <= check_in) AS earlier_c,
           arg_min(avg_tmpr_c, day) FILTER (day >= check_in) AS later_c
    FROM unmatched LEFT JOIN temperatures USING (hotel_id)
    GROUP BY hotel_id, check_in, bookings, timed
),
remedied AS (
    SELECT s.hotel_id, bookings, timed,
           CASE WHEN span = 0 THEN 'respell' WHEN after_c IS NOT NULL THEN 'revise' WHEN span <= 8 THEN 'interpolate'
                ELSE 'none' END AS remedy,
           CASE remedy WHEN 'respell' THEN earlier_c WHEN 'revise' THEN after_c
                WHEN 'interpolate' THEN earlier_c + (later_c - earlier_c) * step / span END AS remedied_c
    FROM surroundings s LEFT JOIN revised_temperatures r ON r.hotel_id = s.hotel_id AND r.day = check_in
)
SELECT hotel_id, remedy, sum(bookings)::BIGINT AS bookings, sum(if(remedied_c > 0, timed, 0))::BIGINT AS won_back,
       sum(if(remedied_c <= 0, bookings, 0))::BIGINT AS too_cold
FROM remedied
GROUP BY 1, 2
