WITH placed AS (
    SELECT id AS hotel_id, radians(latitude) AS phi, radians(longitude) AS lam
    FROM hotels
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
),
lacking AS (
    SELECT * FROM (
        SELECT hotel_id, check_in AS day, count(*) AS check_ins
        FROM typed_bookings WHERE check_in IS NOT NULL GROUP BY ALL
    ) JOIN placed USING (hotel_id) ANTI JOIN temperatures USING (hotel_id, day)
),
offers AS (
    SELECT l.hotel_id, l.day, d.hotel_id AS donor_id, avg_tmpr_c,
           2 * 6371 * asin(least(1, sqrt(
               sin((d.phi - l.phi) / 2) ^ 2 + cos(l.phi) * cos(d.phi) * sin((d.lam - l.lam) / 2) ^ 2))) AS distance_km
    FROM lacking l
    JOIN placed d ON d.phi BETWEEN l.phi - 0.002 AND l.phi + 0.002
    JOIN temperatures t ON t.hotel_id = d.hotel_id AND t.day = l.day
)
SELECT hotel_id, day, check_ins, donor_id, distance_km, avg_tmpr_c
FROM lacking LEFT JOIN (SELECT * FROM offers WHERE distance_km <= 10) USING (hotel_id, day)
QUALIFY row_number() OVER (PARTITION BY hotel_id, day ORDER BY distance_km, donor_id) = 1
