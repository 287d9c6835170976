SELECT user_location_country, country AS hotel_country, count(*) AS bookings, count(DISTINCT user_id) AS guests,
       avg(orig_destination_distance) FILTER (isfinite(orig_destination_distance)) AS mean_distance,
       count(*) / sum(count(*)) OVER (PARTITION BY user_location_country) AS share
FROM bookings LEFT JOIN hotels h ON h.id = hotel_id
GROUP BY user_location_country, country
