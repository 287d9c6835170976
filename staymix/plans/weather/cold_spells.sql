WITH freezing AS (SELECT * FROM temperatures WHERE avg_tmpr_c <= 0),
onsets AS (
    SELECT hotel_id, day AS first_day
    FROM freezing f ANTI JOIN freezing eve ON eve.hotel_id = f.hotel_id AND eve.day = f.day - 1
),
spells AS (
    SELECT f.hotel_id, first_day, max(day) AS last_day, count(*)::INT AS days, min(avg_tmpr_c) AS lowest_c
    FROM freezing f ASOF JOIN onsets o ON o.hotel_id = f.hotel_id AND day >= first_day
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, (SELECT count(*) FROM typed_bookings b
           WHERE b.hotel_id = spells.hotel_id AND check_in BETWEEN first_day AND last_day) AS check_ins
FROM spells
