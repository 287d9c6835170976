SELECT user_location_region, hotel_id, count(*) AS bookings, (sum(count(*)) OVER ())::BIGINT AS total_bookings
FROM bookings
WHERE user_location_region IS NOT NULL AND hotel_id IS NOT NULL
GROUP BY user_location_region, hotel_id
QUALIFY count(*) * 1000 > total_bookings
