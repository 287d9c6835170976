WITH pairs AS (
    SELECT hotel_id, count(*) AS merged_rows, sum(live.stays + past.stays) AS merged_stays
    FROM window_counts live JOIN window_counts past USING (hotel_id)
    WHERE live.side = 'live' AND past.side = 'history'
    GROUP BY ALL
)
SELECT hotel_id,
       count(*) FILTER (side = 'history') AS history_groups,
       count(*) FILTER (side = 'live') AS live_groups,
       coalesce(merged_rows, 0) AS merged_rows,
       sum(stays)::BIGINT AS true_stays,
       coalesce(merged_stays, 0)::BIGINT AS merged_stays
FROM window_counts LEFT JOIN pairs USING (hotel_id)
GROUP BY ALL
