WITH arrivals AS (SELECT DISTINCT row(*COLUMNS(* EXCLUDE arrived_at)) AS record, * FROM bookings)
SELECT id, date_time, hotel_id, srch_ci, srch_co, srch_children_cnt, arrived_at
FROM arrivals
QUALIFY coalesce(lag(arrived_at) OVER (PARTITION BY record ORDER BY arrived_at) < arrived_at - INTERVAL 1 HOUR, true)
