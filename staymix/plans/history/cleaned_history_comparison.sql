WITH stays AS (
    SELECT 'reported' AS source, hotel_id, stay_class, srch_children_cnt FROM counted_stays WHERE side = 'history'
    UNION ALL
    SELECT 'cleaned', b.hotel_id, coalesce(stay_class, 'Erroneous data'), srch_children_cnt
    FROM current_bookings b
    JOIN days ci ON ci.text = srch_ci
    LEFT JOIN days co ON co.text = srch_co
    LEFT JOIN classes ON co.day - ci.day BETWEEN min_nights AND max_nights
    JOIN revised_temperatures t ON t.hotel_id = b.hotel_id AND t.day = ci.day
    WHERE status <> 'cancelled' AND year(ci.day) = 2016 AND after_c > 0
),
verdicts AS (
    SELECT *, $most_popular AS leader
    FROM (SELECT source, hotel_id, count(*) AS total, $counters FROM stays GROUP BY ALL)
)
SELECT hotel_id,
       coalesce(max(total) FILTER (source = 'reported'), 0) AS reported_stays,
       max(leader) FILTER (source = 'reported') AS reported_type,
       coalesce(max(total) FILTER (source = 'cleaned'), 0) AS cleaned_stays,
       max(leader) FILTER (source = 'cleaned') AS cleaned_type
FROM verdicts
GROUP BY hotel_id
