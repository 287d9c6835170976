WITH repeated AS (
    SELECT id, wthr_date, count(*) AS readings, count(*) FILTER (avg_tmpr_c > 0) AS warm,
           count(DISTINCT name) AS names
    FROM hotel_weather
    WHERE id IS NOT NULL AND wthr_date IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
),
booked AS (
    SELECT *, (SELECT count(*) FROM bookings b WHERE b.hotel_id = r.id AND srch_ci = wthr_date) AS check_ins
    FROM repeated r
)
SELECT id AS hotel_id, count(*) AS repeated_days, count(*) FILTER (warm NOT IN (0, readings)) AS disputed_days,
       count(*) FILTER (names > 1) AS renamed_days, sum(check_ins)::BIGINT AS bookings,
       coalesce(sum(check_ins * (warm - 1)) FILTER (warm > 0), 0)::BIGINT AS surplus_stays
FROM booked
GROUP BY id
