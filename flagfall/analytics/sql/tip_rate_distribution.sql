SELECT dropoff_borough AS borough,
    least(greatest(5 * floor(round(20 * tip_amount / fare_amount, 11)), -5), 50)::INT AS band_pct,
    count(*) AS trip_count, trip_count / sum(trip_count) OVER (PARTITION BY dropoff_borough) AS borough_share
FROM $zoned_trips
WHERE payment_type = 1 AND fare_amount > 0 AND isfinite(fare_amount) AND isfinite(tip_amount)
GROUP BY dropoff_borough, band_pct
