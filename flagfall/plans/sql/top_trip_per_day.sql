SELECT trip_date, unnest(trip_key)
FROM $valid_rows
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY total_amount DESC, lpep_pickup_datetime, vendorid,
    lpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, payment_type) = 1
