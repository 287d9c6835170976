SELECT b.id, hotel_id, event_time, check_in, check_out,
       CASE WHEN b.id IS NULL THEN 'no_id'
            WHEN h.id IS NULL THEN 'unknown_hotel'
            WHEN event_time IS NULL THEN 'bad_event_time'
            WHEN check_in IS NULL THEN 'bad_check_in'
            WHEN check_out IS NULL THEN 'bad_check_out'
            WHEN nights NOT BETWEEN 1 AND 29 THEN 'bad_length'
            WHEN coalesce(srch_children_cnt, -1) < 0 THEN 'bad_children'
            ELSE 'accepted' END AS status
FROM typed_bookings b LEFT JOIN hotels h ON h.id = hotel_id
