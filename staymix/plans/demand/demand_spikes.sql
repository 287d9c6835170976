WITH daily AS (SELECT srch_destination_id, check_in AS day, count(*) AS check_ins FROM typed_bookings GROUP BY ALL)
SELECT *, 28 * check_ins / trailing_check_ins AS ratio
FROM (
    SELECT d.*, sum(past.check_ins)::BIGINT AS trailing_check_ins, count(*)::INT AS trailing_days
    FROM daily d
    JOIN daily past ON past.srch_destination_id = d.srch_destination_id AND d.day - past.day BETWEEN 1 AND 28
    GROUP BY ALL
)
WHERE trailing_days >= 14 AND check_ins >= 10 AND 28 * check_ins > 3 * trailing_check_ins
