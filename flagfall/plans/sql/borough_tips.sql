SELECT borough, trip_count,
    coalesce(round(try_cast(tip AS DECIMAL(28, 10)), 2)::DOUBLE, tip) AS avg_tip_amount,
    coalesce(round(try_cast(rate AS DECIMAL(28, 10)), 2)::DOUBLE, rate) AS avg_tip_rate_pct
FROM (
    SELECT dropoff_borough AS borough, count(*) AS trip_count, avg(tip_amount) AS tip,
        100 * avg(tip_amount / fare_amount) AS rate
    FROM $zoned_trips
    WHERE payment_type = 1 AND fare_amount > 0
    GROUP BY ALL
)
