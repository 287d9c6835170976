WITH moments AS (SELECT '' AS moment UNION SELECT delivery FROM typed_bookings),
standings AS (
    SELECT hotel_id, moment, stays, $most_popular AS leader
    FROM (
        SELECT hotel_id, moment, count(*) AS stays, $counters
        FROM counted_stays JOIN moments ON side = 'history' OR delivery <= moment
        GROUP BY ALL
    )
)
SELECT hotel_id, moment AS delivery, lag(leader) OVER (PARTITION BY hotel_id ORDER BY moment) AS old_type,
       leader AS new_type, stays
FROM standings
QUALIFY moment <> '' AND old_type IS DISTINCT FROM new_type
