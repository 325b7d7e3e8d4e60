SELECT unnest(trip_key), fare_amount, tip_amount, passenger_count, ratecodeid, store_and_fwd_flag, extra,
    tolls_amount, surcharge_amount, source_file AS _source_file, array_to_string(errors, ',') AS _dq_errors,
    unnest(errors) AS error_type
FROM $raw_rows
