SELECT source_file, credited_file, count(DISTINCT trip_key) AS shared_trips, count(*) AS repeating_rows,
    count(*) / any_value(file_rows) AS file_share
FROM (
    SELECT source_file, trip_key, min(source_file) OVER (PARTITION BY trip_key) AS credited_file,
        count(*) OVER (PARTITION BY source_file) AS file_rows
    FROM $valid_rows
)
WHERE credited_file <> source_file
GROUP BY source_file, credited_file
