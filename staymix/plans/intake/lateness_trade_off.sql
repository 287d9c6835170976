WITH live AS (
    SELECT delivery, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS run, event_time,
           window_start + INTERVAL 10 SECOND AS window_end
    FROM typed_bookings
    WHERE side = 'live' AND hotel_id IS NOT NULL AND event_time IS NOT NULL
),
clocked AS (
    SELECT *, max(event_time) OVER () AS newest,
           max(event_time) OVER (ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS seen
    FROM live
)
SELECT delivery AS month, seconds::BIGINT AS lateness_seconds, count(*) AS bookings,
       count(*) FILTER (window_end <= seen - to_seconds(seconds)) AS dropped,
       count(*) FILTER (window_end > newest - to_seconds(seconds)) AS withheld
FROM clocked, (VALUES (600), (3600), (21600), (86400), (604800)) candidates(seconds)
GROUP BY 1, 2
