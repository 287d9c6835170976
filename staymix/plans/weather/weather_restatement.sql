SELECT b.hotel_id, stay_class,
       count(*) FILTER (before_c > 0) AS warm_before,
       count(*) FILTER (after_c > 0 AND coalesce(before_c, 0) <= 0) AS gained,
       count(*) FILTER (before_c > 0 AND coalesce(after_c, 0) <= 0) AS lost,
       count(*) FILTER (after_c > 0) AS warm_after
FROM typed_bookings b JOIN revised_temperatures t ON t.hotel_id = b.hotel_id AND day = check_in
GROUP BY ALL
HAVING gained > 0 OR lost > 0
