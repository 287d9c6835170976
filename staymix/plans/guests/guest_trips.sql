WITH stays AS (SELECT DISTINCT user_id, hotel_id, check_in, check_out FROM plausible_stays WHERE user_id IS NOT NULL),
departures AS (
    SELECT DISTINCT user_id, check_in AS trip_start
    FROM stays s
    ANTI JOIN stays earlier
        ON earlier.user_id = s.user_id AND earlier.check_in < s.check_in AND earlier.check_out >= s.check_in
)
SELECT s.user_id, trip_start, max(check_out) AS trip_end, (max(check_out) - trip_start)::INT AS nights,
       count(*) AS stays, count(DISTINCT hotel_id) AS hotels
FROM stays s ASOF JOIN departures d ON d.user_id = s.user_id AND check_in >= trip_start
GROUP BY s.user_id, trip_start
