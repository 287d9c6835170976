SELECT * EXCLUDE cnt_with_children, $most_popular AS most_popular_stay_type
FROM (SELECT hotel_id, srch_ci, $counters FROM warm_stays WHERE side = 'live' GROUP BY ALL)
