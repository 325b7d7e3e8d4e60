WITH sides AS (
    SELECT table_name, trip_key, fare_amount, tip_amount, source_file
    FROM $delivered_rows
    WHERE is_valid AND table_name <> 'trip_archive'
    QUALIFY row_number() OVER (PARTITION BY table_name, trip_key ORDER BY source_file, fare_amount, tip_amount) = 1
)
SELECT unnest(trip_key), fare_amount, tip_amount, source_file,
    CASE WHEN count(*) FILTER (table_name = 'trips') OVER trip = 0 THEN 'INSERTED'
        WHEN count(DISTINCT (fare_amount, tip_amount)) OVER trip = 2 THEN 'UPDATED'
        ELSE 'UNCHANGED' END AS merge_action
FROM sides
WINDOW trip AS (PARTITION BY trip_key)
QUALIFY (merge_action = 'UNCHANGED') = (table_name = 'trips')
