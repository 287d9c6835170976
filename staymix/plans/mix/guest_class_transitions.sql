WITH steps AS (
    SELECT stay_class AS from_class,
           lead(stay_class) OVER (PARTITION BY user_id ORDER BY event_time, stay_class) AS to_class
    FROM (SELECT DISTINCT user_id, event_time, stay_class FROM typed_bookings)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT from_class, to_class, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS share
FROM steps
WHERE to_class IS NOT NULL
GROUP BY 1, 2
