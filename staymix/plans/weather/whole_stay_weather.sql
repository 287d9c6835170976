WITH summaries AS (
    SELECT s.hotel_id, check_in, nights,
           count(day)::INT AS known_days,
           (count(*) FILTER (avg_tmpr_c <= 0))::INT AS freezing_days,
           min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c,
           arg_min(avg_tmpr_c, day) AS first_c, arg_max(avg_tmpr_c, day) AS last_c
    FROM (SELECT DISTINCT hotel_id, check_in, check_out, nights FROM plausible_stays) s
    LEFT JOIN temperatures t ON t.hotel_id = s.hotel_id AND day >= check_in AND day < check_out
    GROUP BY ALL
)
SELECT id, summaries.*
FROM plausible_stays JOIN summaries USING (hotel_id, check_in, nights)
