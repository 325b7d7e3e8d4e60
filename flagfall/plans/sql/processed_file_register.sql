WITH loads AS (
    SELECT dataset, source_file, ingestion_run_id, max(records_read) AS records
    FROM (
        SELECT dataset, source_file, ingestion_run_id, records_read FROM ingestion_log
        UNION ALL
        SELECT 'green_taxi_trips', source_file, '20260406T040000Z', count(*) FROM trips GROUP BY source_file
    )
    GROUP BY ALL
)
SELECT dataset, source_file, count(*) AS load_count,
    min(ingestion_run_id) AS first_run_id, max(ingestion_run_id) AS last_run_id,
    list(records ORDER BY ingestion_run_id DESC)[1] AS last_records,
    last_records - list(records ORDER BY ingestion_run_id DESC)[2] AS records_change
FROM loads
GROUP BY dataset, source_file
