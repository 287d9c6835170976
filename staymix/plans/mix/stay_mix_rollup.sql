SELECT *, $most_popular AS most_popular_stay_type
FROM (
    SELECT CASE grouping(country, city, hotel_id)
               WHEN 0 THEN 'hotel' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'all' END AS level,
           country, city, hotel_id, $counters
    FROM warm_stays LEFT JOIN hotels h ON h.id = hotel_id
    GROUP BY ROLLUP (country, city, hotel_id)
    HAVING count(*) > 0
)
