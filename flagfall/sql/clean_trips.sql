-- The valid rows once per trip key.
SELECT * FROM $valid_rows
QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY source_file, fare_amount, tip_amount,
    passenger_count, ratecodeid, store_and_fwd_flag, extra, tolls_amount, surcharge_amount) = 1
