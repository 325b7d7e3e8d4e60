WITH sides AS (
    SELECT false AS is_after, pulocationid, total_amount FROM $clean_trips
    UNION ALL
    SELECT DISTINCT ON (trip_key) true, pulocationid, total_amount FROM $rows_after_resends WHERE is_valid
), totals AS (
    SELECT zone, borough, count(*) FILTER (NOT is_after) AS trips_before, count(*) FILTER (is_after) AS trips_after,
        sum(if(is_after, 0, total_amount)) AS old_sum, sum(if(is_after, total_amount, 0)) AS new_sum
    FROM sides LEFT JOIN zone_lookup ON locationid = pulocationid
    GROUP BY zone, borough
)
SELECT * EXCLUDE (old_sum, new_sum),
    coalesce(round(try_cast(old_sum AS DECIMAL(28, 6)), 2)::DOUBLE, old_sum) AS revenue_before,
    coalesce(round(try_cast(new_sum AS DECIMAL(28, 6)), 2)::DOUBLE, new_sum) AS revenue_after,
    (rank() OVER (ORDER BY revenue_before DESC))::INT AS rank_before,
    (rank() OVER (ORDER BY revenue_after DESC))::INT AS rank_after
FROM totals
