SELECT *, $most_popular AS most_popular_stay_type
FROM (SELECT hotel_id, $counters FROM counted_stays WHERE side = 'history' GROUP BY ALL)
