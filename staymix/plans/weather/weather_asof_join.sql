SELECT id, b.hotel_id, check_in,
       CASE WHEN check_in - day <= 3 THEN day END AS weather_day,
       CASE WHEN check_in - day <= 3 THEN avg_tmpr_c END AS avg_tmpr_c
FROM typed_bookings b ASOF LEFT JOIN temperatures t ON t.hotel_id = b.hotel_id AND check_in >= day
