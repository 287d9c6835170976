SELECT id, hotel_id, srch_ci, srch_co, srch_children_cnt, arrived_at, copies, versions
FROM latest_records JOIN (
    SELECT id, count(*) AS copies, count(DISTINCT (hotel_id, srch_ci, srch_co, srch_children_cnt)) AS versions
    FROM bookings
    GROUP BY id
) USING (id)
