WITH closed AS (
    SELECT * FROM window_counts WHERE side = 'live' AND window_end <= (SELECT max(watermark) FROM watermarks)
),
history AS (SELECT hotel_id, $counters FROM counted_stays WHERE side = 'history' GROUP BY ALL),
parts AS (
    SELECT * FROM closed
    UNION ALL BY NAME
    SELECT name, window_start, window_end, history.* FROM closed JOIN history USING (hotel_id)
)
SELECT *, $most_popular AS most_popular_stay_type
FROM (SELECT hotel_id, name, window_start, window_end, sum(COLUMNS('cnt_.*'))::BIGINT FROM parts GROUP BY ALL)
