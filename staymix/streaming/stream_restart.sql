WITH marks AS (
    SELECT max(watermark) FILTER (delivery < '2017') AS first_mark, max(watermark) AS last_mark FROM watermarks
),
live AS (
    SELECT if(window_start + INTERVAL 10 SECOND <= first_mark, 1, 2) AS run, hotel_id, name, window_start,
           count(*) AS stays
    FROM counted_stays, marks
    WHERE side = 'live' AND window_start + INTERVAL 10 SECOND <= last_mark AND (run = 2 OR delivery < '2017')
    GROUP BY ALL
)
SELECT run, live.name, strftime(live.window_start, '%Y-%m-%dT%H:%M:%S.000+0000') AS "start",
       count(*) AS documents, sum(live.stays + past.stays)::BIGINT AS stays
FROM live JOIN window_counts past ON past.hotel_id = live.hotel_id AND past.side = 'history'
GROUP BY ALL
