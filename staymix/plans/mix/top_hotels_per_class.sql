SELECT country, stay_class,
       (row_number() OVER (PARTITION BY country, stay_class ORDER BY stays DESC, hotel_id))::INT AS position,
       hotel_id, name, stays, stays / sum(stays) OVER (PARTITION BY country, stay_class) AS share
FROM (
    SELECT country, stay_class, hotel_id, h.name, count(*) AS stays
    FROM warm_stays JOIN hotels h ON h.id = hotel_id
    WHERE country IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
