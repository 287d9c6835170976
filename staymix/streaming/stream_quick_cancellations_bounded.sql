WITH events AS (
    SELECT false AS cancels, delivery, id AS booking_id, hotel_id AS detail, event_time AS moment FROM typed_bookings
    UNION ALL
    SELECT true, strftime(arrived_at, '%Y-%m'), booking_id, change_id, changed_at
    FROM booking_changes WHERE change_type = 'cancel'
),
usable AS (SELECT * FROM events WHERE booking_id IS NOT NULL AND moment IS NOT NULL),
seen AS (
    SELECT delivery, max(max(moment) FILTER (NOT cancels)) OVER earlier AS booked,
           max(max(moment) FILTER (cancels)) OVER earlier AS cancelled
    FROM usable
    GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
kept AS (
    SELECT * FROM usable JOIN seen USING (delivery)
    WHERE booked IS NULL OR cancelled IS NULL
       OR moment > date_trunc('millisecond', least(booked, cancelled)) - INTERVAL 1 HOUR
)
SELECT booking_id, b.detail AS hotel_id, b.moment AS booked_at, c.detail AS change_id, c.moment AS cancelled_at,
       min(greatest(b.delivery, c.delivery)) AS matched_in
FROM kept b JOIN kept c USING (booking_id)
WHERE NOT b.cancels AND c.cancels AND c.moment BETWEEN b.moment AND b.moment + INTERVAL 1 HOUR
GROUP BY ALL
