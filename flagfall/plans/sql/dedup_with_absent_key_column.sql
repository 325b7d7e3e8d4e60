SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, total_amount,
    payment_type::INT AS payment_type, count(*) OVER (PARTITION BY trip_key) AS copies,
    source_file, fare_amount, tip_amount
FROM $delivered_rows
WHERE table_name = 'trip_archive' AND is_valid
QUALIFY row_number() OVER (
    PARTITION BY trip_key ORDER BY source_file, fare_amount NULLS FIRST, tip_amount NULLS FIRST) = 1
