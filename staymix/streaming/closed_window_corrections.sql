WITH marks AS (SELECT *, lag(watermark) OVER (ORDER BY delivery) AS previous FROM watermarks)
SELECT hotel_id, window_start,
       count(*) FILTER (previous IS NULL OR window_start + INTERVAL 10 SECOND > previous) AS published_stays,
       count(*) AS actual_stays
FROM counted_stays JOIN marks USING (delivery)
WHERE side = 'live' AND window_start + INTERVAL 10 SECOND <= (SELECT max(watermark) FROM watermarks)
GROUP BY ALL
HAVING published_stays <> actual_stays
