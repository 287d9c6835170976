WITH leads AS (
    SELECT hotel_id, stay_class, (check_in - event_time::DATE)::INT AS days_ahead,
           row_number() OVER (PARTITION BY hotel_id, stay_class ORDER BY days_ahead) AS position,
           count(*) OVER (PARTITION BY hotel_id, stay_class) AS n
    FROM typed_bookings
    WHERE hotel_id IS NOT NULL AND check_in >= event_time::DATE
)
SELECT hotel_id, stay_class, count(*) AS bookings,
       max(days_ahead) FILTER (position = (n * 10 + 99) // 100) AS p10_days,
       max(days_ahead) FILTER (position = (n * 50 + 99) // 100) AS p50_days,
       max(days_ahead) FILTER (position = (n * 90 + 99) // 100) AS p90_days
FROM leads
GROUP BY ALL
