SELECT DISTINCT booking_id, hotel_id, event_time AS booked_at, change_id, changed_at AS cancelled_at
FROM typed_bookings JOIN booking_changes ON booking_id = id
WHERE change_type = 'cancel' AND changed_at BETWEEN event_time AND event_time + INTERVAL 1 HOUR
