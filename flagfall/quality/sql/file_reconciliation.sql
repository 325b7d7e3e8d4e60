SELECT source_file, file_month AS source_year_month, count(*) AS records_read,
    count(*) FILTER (NOT is_valid) AS invalid_records,
    count(*) FILTER (is_valid AND copy_no = 1) AS valid_records,
    count(*) FILTER (is_valid AND file_no > 1) AS repeats_of_other_files,
    count(*) FILTER (is_valid AND file_no = 1 AND copy_no > 1) AS repeats_within_file
FROM (
    SELECT *, row_number() OVER trip AS copy_no, rank() OVER trip AS file_no
    FROM $raw_rows
    WINDOW trip AS (PARTITION BY trip_key ORDER BY source_file)
)
GROUP BY ALL
