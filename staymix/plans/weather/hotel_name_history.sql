WITH daily AS (
    SELECT id AS hotel_id, day, min(name) AS name
    FROM hotel_weather JOIN days ON text = wthr_date
    WHERE id IS NOT NULL AND name IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, (sum(renamed::INT) OVER (PARTITION BY hotel_id ORDER BY day))::INT AS version
    FROM (SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY hotel_id ORDER BY day) AS renamed FROM daily)
)
SELECT hotel_id, version, name, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY hotel_id ORDER BY version) AS valid_to, count(*)::INT AS days_seen
FROM numbered
GROUP BY hotel_id, version, name
