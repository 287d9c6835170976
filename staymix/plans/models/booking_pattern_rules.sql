WITH subsets AS (
    SELECT concat_ws(',',
               'channel=' || channel, 'is_mobile=' || is_mobile, 'is_package=' || is_package,
               'posa_continent=' || posa_continent, 'srch_adults_cnt=' || srch_adults_cnt,
               'srch_children_cnt=' || srch_children_cnt, 'srch_destination_type_id=' || srch_destination_type_id
           ) AS traits,
           7 - bit_count(grouping(channel, is_mobile, is_package, posa_continent, srch_adults_cnt, srch_children_cnt,
                                  srch_destination_type_id)) AS chosen,
           stay_class, count(*) AS bookings
    FROM typed_bookings
    GROUP BY stay_class,
             CUBE (channel, is_mobile, is_package, posa_continent, srch_adults_cnt, srch_children_cnt,
                   srch_destination_type_id)
),
shares AS (
    SELECT stay_class, sum(bookings) OVER () AS n, bookings / n AS share FROM subsets WHERE chosen = 0
)
SELECT traits, stay_class, bookings, bookings / sum(bookings) OVER (PARTITION BY traits) AS confidence,
       confidence / share AS lift
FROM subsets JOIN shares USING (stay_class)
WHERE traits <> '' AND len(string_split(traits, ',')) = chosen
QUALIFY 100 * bookings >= n AND confidence >= 0.5
