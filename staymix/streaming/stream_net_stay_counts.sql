WITH standing AS (
    SELECT hotel_id, srch_children_cnt, coalesce(stay_class, 'Erroneous data') AS stay_class
    FROM current_bookings
    LEFT JOIN days ci ON ci.text = srch_ci
    LEFT JOIN days co ON co.text = srch_co
    LEFT JOIN classes ON co.day - ci.day BETWEEN min_nights AND max_nights
    WHERE status <> 'cancelled' AND hotel_id IS NOT NULL
)
SELECT *, $most_popular AS most_popular_stay_type
FROM (SELECT hotel_id, $counters FROM standing GROUP BY ALL)
