SELECT decile, count(*) AS trip_count, min(total_amount) AS min_amount, max(total_amount) AS max_amount,
    sum(total_amount) AS total_revenue, total_revenue / sum(total_revenue) OVER () AS revenue_share
FROM (
    SELECT total_amount, (10 * (row_number() OVER (ORDER BY total_amount) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM $clean_trips
)
GROUP BY decile
