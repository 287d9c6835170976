SELECT *, $most_popular AS most_popular_stay_type
FROM (
    SELECT hotel_id, count(*) FILTER (side = 'history') AS history_stays, count(*) FILTER (side = 'live') AS live_stays,
           $counters
    FROM counted_stays
    GROUP BY ALL
)
