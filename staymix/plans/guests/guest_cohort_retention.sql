WITH active AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM typed_bookings
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_guests FROM active GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT user_id) AS active_guests,
       cohort_guests, active_guests / cohort_guests AS retention
FROM active JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_guests
