WITH flows AS (
    SELECT pickup_borough, dropoff_borough, count(*) AS trip_count, sum(total_amount) AS total_revenue,
        avg(micros) / 60e6 AS avg_minutes,
        trip_count / sum(trip_count) OVER (PARTITION BY pickup_borough) AS origin_share
    FROM $zoned_trips
    GROUP BY pickup_borough, dropoff_borough
)
SELECT there.*, coalesce(back.trip_count, 0) AS return_trips
FROM flows there
LEFT JOIN flows back ON back.pickup_borough IS NOT DISTINCT FROM there.dropoff_borough
    AND back.dropoff_borough IS NOT DISTINCT FROM there.pickup_borough
