SELECT hotel_id, day, after_c AS avg_tmpr_c,
       CASE WHEN revision_id IS NULL THEN 'kept' WHEN before_c IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM revised_temperatures
WHERE after_c IS NOT NULL
