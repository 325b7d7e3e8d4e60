SELECT unnest(trip_key), fare_amount, tip_amount, passenger_count, ratecodeid, store_and_fwd_flag, extra,
    tolls_amount, surcharge_amount, source_file AS _source_file, 'green_taxi_trips' AS _dataset,
    file_month AS _source_year_month
FROM $raw_rows
