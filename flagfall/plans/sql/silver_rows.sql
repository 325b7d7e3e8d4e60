SELECT unnest(trip_key), fare_amount, tip_amount, passenger_count, ratecodeid, store_and_fwd_flag, extra,
    tolls_amount, surcharge_amount, source_file AS _source_file, file_month AS _source_year_month
FROM $clean_trips
