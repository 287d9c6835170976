WITH stays AS (SELECT DISTINCT user_id, hotel_id, check_in, check_out FROM plausible_stays)
SELECT a.*, count(*) AS conflicts,
       max(least(a.check_out, b.check_out) - greatest(a.check_in, b.check_in))::INT AS most_shared_nights
FROM stays a JOIN stays b ON a.user_id = b.user_id
WHERE a.hotel_id <> b.hotel_id AND a.check_in < b.check_out AND b.check_in < a.check_out
GROUP BY ALL
