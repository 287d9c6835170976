SELECT hotel_id, name, window_start, COLUMNS('cnt_.*')::INT, $most_popular AS most_popular_stay_type
FROM (
    SELECT hotel_id, name, event_time::DATE::TIMESTAMP AS window_start, $counters
    FROM warm_stays
    WHERE srch_ci LIKE '%2017%' AND avg_tmpr_c > 10 AND event_time IS NOT NULL
    GROUP BY ALL
)
