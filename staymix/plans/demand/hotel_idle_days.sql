WITH pauses AS (
    SELECT hotel_id, check_in, lead(check_in) OVER (PARTITION BY hotel_id ORDER BY check_in) - check_in - 1 AS idle
    FROM (SELECT DISTINCT hotel_id, check_in FROM typed_bookings WHERE hotel_id IS NOT NULL AND check_in IS NOT NULL)
)
SELECT hotel_id,
       count(*)::INT AS check_in_days,
       (max(check_in) - min(check_in) + 1 - count(*))::INT AS idle_days,
       coalesce(max(idle), 0)::INT AS longest_idle_run,
       first(check_in + 1 ORDER BY idle DESC, check_in) FILTER (idle > 0) AS longest_run_start
FROM pauses
GROUP BY hotel_id
