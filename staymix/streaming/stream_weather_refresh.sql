WITH check_ins AS (
    SELECT delivery, hotel_id, check_in AS day, count(*) AS n
    FROM typed_bookings
    WHERE side = 'live' AND hotel_id IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT c.*, if(revision_id IS NULL, avg_tmpr_c, revised_c) AS degrees
    FROM check_ins c
    LEFT JOIN temperatures t ON t.hotel_id = c.hotel_id AND t.day = c.day
    LEFT JOIN revisions r ON r.hotel_id = c.hotel_id AND r.day = c.day AND strftime(revised_at, '%Y-%m') <= delivery
    QUALIFY row_number() OVER (PARTITION BY delivery, c.hotel_id, c.day ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT delivery, hotel_id, sum(n)::BIGINT AS bookings, sum(if(degrees IS NULL, 0, n))::BIGINT AS with_weather,
       sum(if(degrees > 0, n, 0))::BIGINT AS warm
FROM judged
GROUP BY ALL
