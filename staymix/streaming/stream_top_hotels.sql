SELECT day, (row_number() OVER (PARTITION BY day ORDER BY stays DESC, hotel_id))::INT AS position, hotel_id, stays
FROM (SELECT event_time::DATE AS day, hotel_id, count(*) AS stays FROM counted_stays WHERE side = 'live' GROUP BY ALL)
QUALIFY position <= 10
