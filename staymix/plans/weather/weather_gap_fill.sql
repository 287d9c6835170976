SELECT hotel_id, before_day + step::INT AS day, before_day, after_day,
       before_c + (after_c - before_c) * step / (after_day - before_day) AS avg_tmpr_c
FROM (
    SELECT hotel_id, day AS before_day, avg_tmpr_c AS before_c,
           lead(day) OVER by_day AS after_day, lead(avg_tmpr_c) OVER by_day AS after_c
    FROM temperatures
    WINDOW by_day AS (PARTITION BY hotel_id ORDER BY day)
) JOIN range(1, 8) steps(step) ON step < after_day - before_day
WHERE after_day - before_day <= 8
