WITH delays AS (
    SELECT arrived_at::DATE AS arrival_day,
           (epoch(date_trunc('second', arrived_at)) - epoch(date_trunc('second', event_time)))::BIGINT AS delay,
           row_number() OVER (PARTITION BY arrival_day ORDER BY delay) AS position,
           count(*) OVER (PARTITION BY arrival_day) AS n
    FROM typed_bookings
    WHERE event_time IS NOT NULL
)
SELECT arrival_day,
       count(*) AS bookings,
       max(delay) FILTER (position = (n * 50 + 99) // 100) AS p50_seconds,
       max(delay) FILTER (position = (n * 95 + 99) // 100) AS p95_seconds,
       max(delay) FILTER (position = (n * 99 + 99) // 100) AS p99_seconds,
       max(delay) AS max_seconds,
       count(*) FILTER (delay > 3600) AS over_one_hour
FROM delays
GROUP BY ALL
