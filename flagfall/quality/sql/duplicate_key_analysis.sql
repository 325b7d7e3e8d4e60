SELECT unnest(trip_key), count(*) AS copies,
    count(DISTINCT (fare_amount, tip_amount, passenger_count, ratecodeid, store_and_fwd_flag, extra, tolls_amount,
        surcharge_amount)) AS versions,
    count(DISTINCT source_file) AS file_count, min(source_file) AS first_file, max(source_file) AS last_file,
    min(tip_amount) AS min_tip, max(tip_amount) AS max_tip
FROM $valid_rows
GROUP BY trip_key
HAVING copies > 1
