SELECT unnest(trip_key), source_file AS _source_file, fare_amount, tip_amount, tip_amount / fare_amount AS tip_rate
FROM $clean_trips
WHERE payment_type = 1 AND fare_amount > 0
