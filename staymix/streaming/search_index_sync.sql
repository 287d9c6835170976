WITH months AS (
    SELECT delivery, lag(delivery) OVER (ORDER BY delivery) AS previous
    FROM (
        SELECT strftime(arrived_at, '%Y-%m') AS delivery FROM bookings
        UNION SELECT strftime(arrived_at, '%Y-%m') FROM booking_changes
        UNION SELECT strftime(revised_at, '%Y-%m') FROM weather_revisions
    )
),
records_then AS (
    SELECT delivery, b.* FROM bookings b JOIN months ON strftime(arrived_at, '%Y-%m') <= delivery WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY delivery, id
        ORDER BY arrived_at DESC, srch_co DESC NULLS LAST, srch_ci DESC NULLS LAST, hotel_id DESC NULLS LAST,
                 srch_children_cnt DESC NULLS LAST)
),
changes_then AS (
    SELECT delivery, booking_id AS id, change_type, srch_ci, srch_co
    FROM booking_changes JOIN months ON strftime(arrived_at, '%Y-%m') <= delivery
    WHERE change_type IN ('amend', 'cancel')
    QUALIFY 1 = row_number() OVER (PARTITION BY delivery, booking_id ORDER BY changed_at DESC, change_id DESC)
),
revisions_then AS (
    SELECT delivery, r.* FROM revisions r JOIN months ON strftime(revised_at, '%Y-%m') <= delivery
    QUALIFY 1 = row_number() OVER (PARTITION BY delivery, hotel_id, day ORDER BY revised_at DESC, revision_id DESC)
),
standing AS (
    SELECT delivery, hotel_id, srch_children_cnt,
           if(change_type = 'amend', c.srch_ci, b.srch_ci) AS check_in_text,
           if(change_type = 'amend', c.srch_co, b.srch_co) AS check_out_text
    FROM records_then b LEFT JOIN changes_then c USING (delivery, id)
    WHERE change_type IS DISTINCT FROM 'cancel'
),
classed AS (
    SELECT delivery, hotel_id, ci.day, coalesce(stay_class, 'Erroneous data') AS stay_class, srch_children_cnt
    FROM standing
    JOIN days ci ON ci.text = check_in_text
    LEFT JOIN days co ON co.text = check_out_text
    LEFT JOIN classes ON co.day - ci.day BETWEEN min_nights AND max_nights
),
indexed AS (
    SELECT *, [*COLUMNS('cnt_.*_(stay|data)')] AS content, $most_popular AS most_popular_stay_type
    FROM (
        SELECT delivery, hotel_id, day, $counters
        FROM classed
        LEFT JOIN temperatures USING (hotel_id, day)
        LEFT JOIN revisions_then USING (delivery, hotel_id, day)
        WHERE if(revision_id IS NULL, avg_tmpr_c, revised_c) > 0
        GROUP BY ALL
    )
),
formerly AS (SELECT m.delivery, hotel_id, day, content AS former FROM indexed i JOIN months m ON i.delivery = previous)
SELECT delivery, hotel_id, day AS check_in,
       CASE WHEN former IS NULL THEN 'create' WHEN content IS NULL THEN 'delete' ELSE 'update' END AS action,
       COLUMNS('cnt_.*_(stay|data)'), most_popular_stay_type
FROM indexed FULL JOIN formerly USING (delivery, hotel_id, day)
WHERE content IS DISTINCT FROM former
