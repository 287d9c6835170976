SELECT *, (sum(stays) OVER (PARTITION BY grain, stay_class ORDER BY period_start))::BIGINT AS running_stays
FROM (
    SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS period_start, stay_class, count(*) AS stays
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM counted_stays WHERE side = 'live')
    GROUP BY ALL
)
