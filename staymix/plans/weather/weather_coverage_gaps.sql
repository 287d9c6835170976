SELECT hotel_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS days,
       (SELECT count(*) FROM typed_bookings b
        WHERE b.hotel_id = gaps.hotel_id AND check_in BETWEEN gap_start AND gap_end) AS check_ins
FROM (
    SELECT hotel_id, day + 1 AS gap_start, lead(day) OVER (PARTITION BY hotel_id ORDER BY day) - 1 AS gap_end
    FROM temperatures
) gaps
WHERE gap_start <= gap_end
