WITH used AS (SELECT * FROM typed_bookings WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
openings AS (
    SELECT user_id, event_time AS session_start
    FROM used
    QUALIFY coalesce(
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE, true)
)
SELECT u.user_id, session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS bookings,
       count(DISTINCT hotel_id) AS hotels, count(*) FILTER (srch_children_cnt > 0) AS with_children
FROM used u ASOF JOIN openings o ON o.user_id = u.user_id AND event_time >= session_start
GROUP BY u.user_id, session_start
HAVING session_end <= (SELECT max(event_time) FROM used) - INTERVAL 1 HOUR
