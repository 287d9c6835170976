WITH ranked AS (
    SELECT hotel_id, day, avg_tmpr_c, country, city,
           row_number() OVER (PARTITION BY country, city, day ORDER BY avg_tmpr_c) AS position,
           count(*) OVER (PARTITION BY country, city, day) AS city_hotels
    FROM temperatures JOIN hotels ON id = hotel_id
)
SELECT r.hotel_id, day, r.avg_tmpr_c, m.avg_tmpr_c AS city_median_c, r.city_hotels,
       (r.avg_tmpr_c > 0) <> (m.avg_tmpr_c > 0) AS crosses_freezing,
       (SELECT count(*) FROM typed_bookings b WHERE b.hotel_id = r.hotel_id AND check_in = r.day) AS check_ins
FROM ranked r JOIN ranked m USING (country, city, day)
WHERE m.position = (m.city_hotels + 1) // 2 AND r.city_hotels >= 3 AND abs(r.avg_tmpr_c - m.avg_tmpr_c) > 5
