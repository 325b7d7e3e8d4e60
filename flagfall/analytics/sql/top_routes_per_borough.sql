SELECT pickup_month, pickup_borough AS borough,
    (row_number() OVER (PARTITION BY pickup_month, pickup_borough ORDER BY count(*) DESC, pulocationid, dolocationid))::INT
        AS position,
    pulocationid, dolocationid, pickup_zone, dropoff_zone, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM $zoned_trips
GROUP BY pickup_month, pickup_borough, pulocationid, dolocationid, pickup_zone, dropoff_zone
QUALIFY position <= 10
