WITH ranked AS (
    SELECT pickup_month, pickup_zone AS zone, pickup_borough AS borough,
        coalesce(round(try_cast(sum(total_amount) AS DECIMAL(28, 6)), 2)::DOUBLE, sum(total_amount)) AS total_revenue,
        (rank() OVER richest_first)::INT AS revenue_rank,
        sum(total_revenue) OVER richest_first / nullif(sum(total_revenue) OVER (PARTITION BY pickup_month), 0)
            AS cumulative_share
    FROM $zoned_trips
    GROUP BY pickup_month, pickup_zone, pickup_borough
    WINDOW richest_first AS (PARTITION BY pickup_month ORDER BY total_revenue DESC)
)
SELECT r.*, p.revenue_rank AS previous_rank, p.total_revenue AS previous_revenue
FROM ranked r
LEFT JOIN ranked p ON p.zone IS NOT DISTINCT FROM r.zone AND p.borough IS NOT DISTINCT FROM r.borough
    AND p.pickup_month = strftime((r.pickup_month || '-01')::DATE - 1, '%Y-%m')
