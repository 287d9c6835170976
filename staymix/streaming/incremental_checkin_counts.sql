SELECT * EXCLUDE cnt_with_children
FROM (
    SELECT hotel_id, check_in, $counters, min(delivery) AS first_delivery, max(delivery) AS last_delivery
    FROM typed_bookings
    WHERE hotel_id IS NOT NULL AND check_in IS NOT NULL
    GROUP BY ALL
)
