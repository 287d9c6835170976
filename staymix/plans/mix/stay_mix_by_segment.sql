SELECT *, $most_popular AS most_popular_stay_type
FROM (
    SELECT grouping(is_mobile, is_package, channel)::INT AS totalled, is_mobile, is_package, channel, $counters
    FROM warm_stays
    GROUP BY CUBE (is_mobile, is_package, channel)
    HAVING count(*) > 0
)
