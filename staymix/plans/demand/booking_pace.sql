WITH cut_offs AS (
    SELECT *, (week_start - days_before)::TIMESTAMP AS cut_off
    FROM (
        SELECT id, srch_destination_id, event_time, date_trunc('week', check_in)::DATE AS week_start,
               unnest([0, 7, 14, 28, 56]) AS days_before
        FROM typed_bookings
        WHERE srch_destination_id IS NOT NULL AND event_time IS NOT NULL AND check_in IS NOT NULL
    )
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM booking_changes WHERE booking_id = id AND change_type = 'cancel' AND changed_at < cut_off
    ) AS undone
    FROM cut_offs
)
SELECT srch_destination_id, week_start, days_before,
       count(*) FILTER (event_time < cut_off) AS booked,
       count(*) FILTER (event_time < cut_off AND undone) AS cancelled,
       count(*) FILTER (event_time < cut_off AND NOT undone) AS on_books
FROM judged
GROUP BY ALL
