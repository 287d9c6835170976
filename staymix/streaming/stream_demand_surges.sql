SELECT srch_destination_id, opens AS window_start, opens + INTERVAL 1 HOUR AS window_end, count(*) AS bookings,
       count(*) FILTER (srch_children_cnt > 0) AS with_children
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS opens
    FROM typed_bookings
    WHERE srch_destination_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
HAVING count(*) >= 10
