SELECT 'green_taxi_trips' AS dataset, source_file AS _source_file, file_month AS source_year_month,
    count(*) AS records_read, 'bronze' AS layer
FROM $raw_rows
GROUP BY source_file, file_month
