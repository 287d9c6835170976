SELECT country, count(*) AS bookings, avg(nights) AS mean_nights,
       regr_slope(nights, avg_tmpr_c) AS slope, regr_intercept(nights, avg_tmpr_c) AS intercept
FROM plausible_stays s
JOIN temperatures t ON t.hotel_id = s.hotel_id AND day = check_in
JOIN hotels h ON h.id = s.hotel_id
WHERE country IS NOT NULL
GROUP BY country
HAVING count(DISTINCT avg_tmpr_c) >= 2
