WITH marks AS (SELECT *, lag(watermark) OVER (ORDER BY delivery) AS previous FROM watermarks),
kept AS (
    SELECT hotel_id, window_start, count(*) AS stays
    FROM counted_stays JOIN marks USING (delivery)
    WHERE side = 'live' AND (previous IS NULL OR window_start + INTERVAL 10 SECOND > previous)
    GROUP BY ALL
)
SELECT kept.*, min(delivery) AS closed_in
FROM kept JOIN marks ON window_start + INTERVAL 10 SECOND <= watermark
GROUP BY ALL
