SELECT id, date_time, hotel_id, srch_ci, srch_co, srch_children_cnt
FROM (SELECT DISTINCT * EXCLUDE arrived_at FROM bookings)
