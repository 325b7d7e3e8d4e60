WITH levels AS (
    SELECT *, sum(step) OVER (PARTITION BY borough ORDER BY moment) AS under_way
    FROM (
        SELECT pickup_borough AS borough, unnest([lpep_pickup_datetime, lpep_dropoff_datetime]) AS moment,
            unnest([1, -1]) AS step
        FROM $zoned_trips
    )
)
SELECT borough, moment::DATE AS trip_date, count(*) AS trip_count, max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels
WHERE step = 1
GROUP BY ALL
