WITH dated AS (
    SELECT 'booked' AS stage, id, srch_ci, srch_co FROM latest_records
    UNION ALL SELECT 'current', id, srch_ci, srch_co FROM current_bookings WHERE status <> 'cancelled'
),
staged AS (
    SELECT stage, id, coalesce(stay_class, 'Erroneous data') AS stay_class
    FROM dated
    LEFT JOIN days ci ON ci.text = srch_ci
    LEFT JOIN days co ON co.text = srch_co
    LEFT JOIN classes ON co.day - ci.day BETWEEN min_nights AND max_nights
),
moves AS (
    SELECT max(stay_class) FILTER (stage = 'booked') AS booked_class, status,
           max(stay_class) FILTER (stage = 'current') AS current_class
    FROM staged JOIN current_bookings USING (id)
    GROUP BY id, status
)
SELECT booked_class, status, current_class, count(*) AS bookings,
       count(*) / sum(count(*)) OVER (PARTITION BY booked_class) AS share
FROM moves
GROUP BY 1, 2, 3
