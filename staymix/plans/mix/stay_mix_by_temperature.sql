SELECT *, $most_popular AS most_popular_stay_type
FROM (
    SELECT (floor(avg_tmpr_c / 5) * 5)::BIGINT AS band_from_c, $counters
    FROM typed_bookings b LEFT JOIN temperatures t ON t.hotel_id = b.hotel_id AND day = check_in
    GROUP BY ALL
)
