WITH dated AS (
    SELECT *, greatest(arrived_at::DATE, CASE WHEN nights BETWEEN 1 AND 29 THEN check_out END) AS last_day
    FROM typed_bookings
),
judged AS (
    SELECT *, max(arrived_at::DATE) OVER ()
              - if(user_id IS NULL, last_day, max(last_day) OVER (PARTITION BY user_id)) > 90 AS expired
    FROM dated
)
SELECT id, hotel_id, srch_ci, srch_co, if(expired, NULL, user_id) AS user_id, user_location_country,
       if(expired, NULL, user_location_region) AS user_location_region,
       if(expired, NULL, user_location_city) AS user_location_city,
       if(expired, NULL, orig_destination_distance) AS orig_destination_distance,
       expired
FROM judged
