-- Sums are taken in hundred-millionths, so that halves round exactly.
SELECT zone, borough, trip_count,
    if(rough < 1e13, ((units + 500000) // 1000000) / 100, rough) AS total_revenue,
    if(rough < 1e13, ((units + 500000 * trip_count) // (1000000 * trip_count)) / 100, rough / trip_count) AS avg_ticket
FROM (
    SELECT pickup_zone AS zone, pickup_borough AS borough, count(*) AS trip_count, sum(total_amount) AS rough,
        sum((try_cast(total_amount::VARCHAR AS DECIMAL(24, 8)) * 100000000)::HUGEINT) AS units
    FROM $zoned_trips
    GROUP BY ALL
)
