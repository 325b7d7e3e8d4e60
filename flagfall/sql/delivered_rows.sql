-- Every row of the three trip tables with its file month, duration and error codes.
SELECT *, len(errors) = 0 AS is_valid
FROM (
    SELECT *,
        nullif(regexp_extract(source_file, 'green_tripdata_([0-9]{4}-[0-9]{2})\.parquet', 1), '') AS file_month,
        regexp_full_match(source_file, 'green_tripdata_[0-9]{4}-[0-9]{2}\.parquet') AS is_monthly,
        lpep_pickup_datetime::DATE AS trip_date,
        strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month,
        epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) AS micros,
        list_filter([
            CASE WHEN lpep_pickup_datetime IS NULL THEN 'NULL_PICKUP_DATETIME' END,
            CASE WHEN lpep_dropoff_datetime IS NULL THEN 'NULL_DROPOFF_DATETIME' END,
            CASE WHEN lpep_pickup_datetime >= lpep_dropoff_datetime THEN 'INVALID_TRIP_DURATION' END,
            CASE WHEN trip_distance IS NULL THEN 'NULL_TRIP_DISTANCE' END,
            CASE WHEN trip_distance < 0 THEN 'NEGATIVE_TRIP_DISTANCE' END,
            CASE WHEN total_amount IS NULL THEN 'NULL_TOTAL_AMOUNT' END,
            CASE WHEN total_amount <= 0 THEN 'INVALID_TOTAL_AMOUNT' END,
            CASE WHEN pulocationid IS NULL THEN 'NULL_PICKUP_LOCATION_ID' END,
            CASE WHEN dolocationid IS NULL THEN 'NULL_DROPOFF_LOCATION_ID' END
        ], lambda code: code IS NOT NULL) AS errors,
        struct_pack(vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
            trip_distance, total_amount, payment_type) AS trip_key
    FROM (
        SELECT 'trips' AS table_name, * FROM trips
        UNION ALL BY NAME SELECT 'trip_resends' AS table_name, * FROM trip_resends
        UNION ALL BY NAME SELECT 'trip_archive' AS table_name, * REPLACE (
            try_cast(if(passenger_count = floor(passenger_count), passenger_count, NULL) AS BIGINT) AS passenger_count,
            try_cast(if(ratecodeid = floor(ratecodeid), ratecodeid, NULL) AS BIGINT) AS ratecodeid
        ) FROM trip_archive
    )
)
