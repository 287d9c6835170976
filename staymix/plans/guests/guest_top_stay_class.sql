SELECT user_id, bookings, greatest(*COLUMNS('cnt_.*_(stay|data)'))::INT AS maxval,
       $most_popular AS most_popular_stay_type
FROM (SELECT user_id, count(*) AS bookings, $counters FROM typed_bookings WHERE user_id IS NOT NULL GROUP BY ALL)
