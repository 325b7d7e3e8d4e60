SELECT source_file AS _source_file, vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
    trip_distance, fare_amount, tip_amount, total_amount, payment_type, passenger_count, ratecodeid,
    store_and_fwd_flag, extra, tolls_amount, surcharge_amount
FROM $clean_trips
