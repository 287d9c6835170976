-- The terms that the SQL definitions of the queries share, in DuckDB's dialect.

day_texts AS (
    SELECT text, regexp_replace(text, '^\s+|\s+$', '', 'g') AS bare
    FROM (
        SELECT srch_ci AS text FROM bookings
        UNION SELECT srch_co FROM bookings
        UNION SELECT date_time FROM bookings
        UNION SELECT srch_ci FROM booking_changes
        UNION SELECT srch_co FROM booking_changes
        UNION SELECT wthr_date FROM hotel_weather
        UNION SELECT wthr_date FROM weather_revisions
    )
),

-- Every date text with the day that it names, if any.
days AS (
    SELECT text, bare, try_cast(CASE
        WHEN regexp_full_match(bare, '\d{4}') THEN bare || '-01-01'
        WHEN regexp_full_match(bare, '\d{4}-\d{1,2}') THEN bare || '-01'
        ELSE regexp_extract(bare, '^(\d{4}-\d{1,2}-\d{1,2})($|[ T])', 1)
    END AS DATE) AS day
    FROM day_texts
),

-- Every time text with the instant that it names, if any.
instants AS (
    SELECT text, CASE
        WHEN regexp_full_match(bare, '[\d-]+') THEN day::TIMESTAMP
        ELSE day + try_cast(part.clock AS TIME) - to_minutes(coalesce(
            try_cast(part.sign || part.hours AS INT) * 60 + try_cast(part.sign || '0' || part.minutes AS INT), 0))
    END AS instant
    FROM (
        SELECT *, regexp_extract(
            bare,
            '^[\d-]+[ T]((?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d)(?::?(\d\d))?)?$',
            ['clock', 'sign', 'hours', 'minutes']) AS part
        FROM days
    )
),

-- The classes of stay, in the order that breaks ties.
classes(precedence, stay_class, min_nights, max_nights) AS (
    VALUES (1, 'Short stay', 1, 1), (2, 'Standard stay', 2, 7), (3, 'Standard extended stay', 8, 14),
           (4, 'Long stay', 15, 29), (5, 'Erroneous data', NULL, NULL)
),

typed_bookings AS (
    SELECT b.*,
           instant AS event_time,
           ci.day AS check_in,
           co.day AS check_out,
           (co.day - ci.day)::INT AS nights,
           coalesce(stay_class, 'Erroneous data') AS stay_class,
           strftime(arrived_at, '%Y-%m') AS delivery,
           time_bucket(INTERVAL 10 SECOND, instant) AS window_start,
           CASE WHEN srch_ci LIKE '%2016%' THEN 'history'
                WHEN srch_ci IS NOT NULL AND srch_children_cnt > 0 THEN 'live' END AS side
    FROM bookings b
    LEFT JOIN instants ON instants.text = date_time
    LEFT JOIN days ci ON ci.text = srch_ci
    LEFT JOIN days co ON co.text = srch_co
    LEFT JOIN classes ON co.day - ci.day BETWEEN min_nights AND max_nights
),

plausible_stays AS (
    SELECT * FROM typed_bookings WHERE hotel_id IS NOT NULL AND nights BETWEEN 1 AND 29
),

-- One row per booking and warm reading of its hotel on its check-in day.
warm_stays AS (
    SELECT b.*, w.name, w.avg_tmpr_c
    FROM typed_bookings b JOIN hotel_weather w ON w.id = b.hotel_id AND w.wthr_date = b.srch_ci
    WHERE w.avg_tmpr_c > 0
),

-- The stays that the windowed reports count.
counted_stays AS (
    SELECT * FROM warm_stays WHERE side IS NOT NULL AND event_time IS NOT NULL
),

window_counts AS (
    SELECT side, hotel_id, name, window_start, window_start + INTERVAL 10 SECOND AS window_end,
           count(*) AS stays, $counters
    FROM counted_stays
    GROUP BY ALL
),

-- The watermark after each monthly delivery.
watermarks AS (
    SELECT delivery,
           max(max(event_time) FILTER (side = 'live' AND hotel_id IS NOT NULL)) OVER (ORDER BY delivery)
               - INTERVAL 1 HOUR AS watermark
    FROM typed_bookings
    GROUP BY delivery
),

-- Every live window added to every history window of its hotel.
merged_windows AS (
    SELECT live.name,
           (live.cnt_erroneous_data + past.cnt_erroneous_data)::INT AS cnt_erroneous_data,
           (live.cnt_short_stay + past.cnt_short_stay)::INT AS cnt_short_stay,
           (live.cnt_standard_stay + past.cnt_standard_stay)::INT AS cnt_standard_stay,
           (live.cnt_standard_extended_stay + past.cnt_standard_extended_stay)::INT AS cnt_standard_extended_stay,
           (live.cnt_long_stay + past.cnt_long_stay)::INT AS cnt_long_stay,
           (live.cnt_with_children + past.cnt_with_children)::INT AS cnt_with_children,
           strftime(live.window_start, '%Y-%m-%dT%H:%M:%S.000+0000') AS "start",
           strftime(live.window_end, '%Y-%m-%dT%H:%M:%S.000+0000') AS "end",
           live.window_end <= (SELECT max(watermark) FROM watermarks) AS closed
    FROM window_counts live JOIN window_counts past USING (hotel_id)
    WHERE live.side = 'live' AND past.side = 'history'
),

temperatures AS (
    SELECT id AS hotel_id, day, max(avg_tmpr_c) AS avg_tmpr_c
    FROM hotel_weather JOIN days ON text = wthr_date
    WHERE id IS NOT NULL AND day IS NOT NULL AND isfinite(avg_tmpr_c)
    GROUP BY ALL
),

revisions AS (
    SELECT id AS hotel_id, day, revised_at, revision_id, CASE WHEN isfinite(avg_tmpr_c) THEN avg_tmpr_c END AS revised_c
    FROM weather_revisions JOIN days ON text = wthr_date
    WHERE id IS NOT NULL AND day IS NOT NULL
),

revised_temperatures AS (
    SELECT hotel_id, day, revision_id, avg_tmpr_c AS before_c,
           CASE WHEN revision_id IS NULL THEN avg_tmpr_c ELSE revised_c END AS after_c
    FROM temperatures FULL JOIN (
        SELECT * FROM revisions
        QUALIFY row_number() OVER (PARTITION BY hotel_id, day ORDER BY revised_at DESC, revision_id DESC) = 1
    ) USING (hotel_id, day)
),

latest_records AS (
    SELECT * FROM bookings WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY arrived_at DESC, srch_co DESC NULLS LAST, srch_ci DESC NULLS LAST, hotel_id DESC NULLS LAST,
                 srch_children_cnt DESC NULLS LAST)
),

current_bookings AS (
    SELECT id, hotel_id,
           CASE change_type WHEN 'amend' THEN 'amended' WHEN 'cancel' THEN 'cancelled' ELSE 'booked' END AS status,
           CASE change_type WHEN 'amend' THEN c.srch_ci ELSE b.srch_ci END AS srch_ci,
           CASE change_type WHEN 'amend' THEN c.srch_co ELSE b.srch_co END AS srch_co,
           CASE change_type WHEN 'amend' THEN c.srch_children_cnt ELSE b.srch_children_cnt END AS srch_children_cnt,
           change_id
    FROM latest_records b LEFT JOIN (
        SELECT * FROM booking_changes WHERE change_type IN ('amend', 'cancel')
        QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) = 1
    ) c ON booking_id = id
)
