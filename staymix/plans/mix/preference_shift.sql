WITH sides AS (
    SELECT *, $most_popular AS leader
    FROM (
        SELECT hotel_id, side, count(*) AS stays, $counters FROM warm_stays WHERE srch_children_cnt > 0 GROUP BY ALL
    )
)
SELECT hotel_id, h.stays AS history_stays, l.stays AS live_stays, h.leader AS history_type, l.leader AS live_type,
       (abs(h.cnt_short_stay / h.stays - l.cnt_short_stay / l.stays)
        + abs(h.cnt_standard_stay / h.stays - l.cnt_standard_stay / l.stays)
        + abs(h.cnt_standard_extended_stay / h.stays - l.cnt_standard_extended_stay / l.stays)
        + abs(h.cnt_long_stay / h.stays - l.cnt_long_stay / l.stays)
        + abs(h.cnt_erroneous_data / h.stays - l.cnt_erroneous_data / l.stays)) / 2 AS shift
FROM sides h JOIN sides l USING (hotel_id)
WHERE h.side = 'history' AND l.side = 'live'
