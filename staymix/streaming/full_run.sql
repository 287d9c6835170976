WITH outputs AS (
    SELECT 'batch_report' AS job, COLUMNS('cnt_.*') FROM window_counts WHERE side = 'history'
    UNION ALL SELECT 'stream_snapshot', COLUMNS('cnt_.*') FROM merged_windows
    UNION ALL SELECT 'stream_console_feed', COLUMNS('cnt_.*') FROM merged_windows WHERE closed
    UNION ALL SELECT 'stream_search_feed', COLUMNS('cnt_.*') FROM merged_windows WHERE closed
)
SELECT job, $most_popular AS most_popular_stay_type, count(*) AS row_count, sum(COLUMNS('cnt_.*'))::BIGINT
FROM outputs
GROUP BY 1, 2
