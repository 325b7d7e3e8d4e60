SELECT unnest(trip_key), fare_amount, tip_amount, source_file AS _source_file, file_month AS _source_year_month
FROM $rows_after_resends
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY source_file, fare_amount, tip_amount) = 1
