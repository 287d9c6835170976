WITH lengths AS (SELECT hotel_id, nights, count(*) AS stays FROM warm_stays GROUP BY ALL),
banded AS (
    SELECT scheme, hotel_id, stays,
           (SELECT min(band_id) FROM stay_bands b
            WHERE b.scheme = s.scheme AND nights BETWEEN min_nights AND coalesce(max_nights, nights)) AS band_id
    FROM lengths, (SELECT DISTINCT scheme FROM stay_bands) s
)
SELECT *,
       row_number() OVER (PARTITION BY scheme, hotel_id ORDER BY stays DESC, band_id NULLS LAST) = 1 AS is_most_popular
FROM (
    SELECT banded.scheme, hotel_id, band_id, coalesce(label, 'Erroneous data') AS label, sum(stays)::BIGINT AS stays
    FROM banded LEFT JOIN stay_bands USING (band_id)
    GROUP BY ALL
)
