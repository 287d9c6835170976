WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY hotel_id) AS guests
    FROM (SELECT DISTINCT user_id, hotel_id FROM bookings WHERE user_id IS NOT NULL AND hotel_id IS NOT NULL)
),
pairs AS (
    SELECT a.hotel_id, b.hotel_id AS other_hotel_id, count(*) AS shared_guests,
           count(*) / (max(a.guests + b.guests) - count(*)) AS similarity
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.hotel_id <> b.hotel_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT hotel_id, (row_number() OVER (PARTITION BY hotel_id ORDER BY similarity DESC, other_hotel_id))::INT AS position,
       other_hotel_id, shared_guests, similarity
FROM pairs
QUALIFY position <= 5
