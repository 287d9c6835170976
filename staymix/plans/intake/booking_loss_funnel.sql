WITH matches AS (
    SELECT id AS hotel_id, wthr_date AS srch_ci, count(*) FILTER (avg_tmpr_c > 0) AS warm
    FROM hotel_weather
    GROUP BY ALL
),
judged AS (
    SELECT CASE WHEN srch_ci IS NULL THEN 'none' WHEN srch_ci LIKE '%2016%' THEN 'history' ELSE 'live' END AS side,
           CASE WHEN srch_ci IS NULL THEN 'no_check_in'
                WHEN b.side IS NULL THEN 'no_children'
                WHEN warm IS NULL THEN 'no_weather'
                WHEN warm = 0 THEN 'not_warm'
                WHEN event_time IS NULL THEN 'bad_event_time'
                ELSE 'counted' END AS outcome,
           warm
    FROM typed_bookings b LEFT JOIN matches USING (hotel_id, srch_ci)
)
SELECT side, outcome, count(*) AS bookings, sum(if(outcome = 'counted', warm, 0))::BIGINT AS stays
FROM judged
GROUP BY ALL
