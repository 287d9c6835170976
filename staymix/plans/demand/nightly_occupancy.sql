SELECT hotel_id, check_in + step::INT AS night, count(*) AS bookings,
       sum(if(srch_rm_cnt > 0, srch_rm_cnt, 0))::BIGINT AS rooms,
       sum(if(srch_adults_cnt > 0, srch_adults_cnt, 0))::BIGINT AS adults,
       sum(if(srch_children_cnt > 0, srch_children_cnt, 0))::BIGINT AS children,
       count(*) FILTER (step = 0) AS arrivals
FROM (SELECT *, unnest(range(nights)) AS step FROM plausible_stays)
GROUP BY ALL
