SELECT site_name, cause, count(*) AS bookings, count(DISTINCT hotel_id) AS hotels, count(*) / max(site_rows) AS share
FROM (
    SELECT site_name, hotel_id, count(*) OVER (PARTITION BY site_name) AS site_rows,
           CASE WHEN srch_ci IS NULL OR srch_co IS NULL THEN 'missing_date'
                WHEN check_in IS NULL OR check_out IS NULL THEN 'unreadable_date'
                WHEN nights < 0 THEN 'reversed'
                WHEN nights = 0 THEN 'same_day'
                WHEN nights >= 30 THEN 'too_long' END AS cause
    FROM typed_bookings
)
WHERE cause IS NOT NULL
GROUP BY site_name, cause
