WITH texts AS (
    SELECT strftime(arrived_at, '%Y-%m') AS delivery, COLUMNS(* EXCLUDE arrived_at)::VARCHAR
    FROM (
        SELECT * REPLACE (
            CASE WHEN isnan(orig_destination_distance) THEN 'NaN'::DOUBLE
                 WHEN orig_destination_distance = 0 THEN 0
                 ELSE orig_destination_distance END AS orig_destination_distance)
        FROM bookings
    )
),
frequencies AS (
    SELECT delivery, column_name, value, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE delivery)))
    GROUP BY ALL
)
SELECT delivery, column_name,
       sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       count(value) AS distinct_count,
       max(if(value IS NULL, 0, n)) AS top_count
FROM frequencies
GROUP BY ALL
