SELECT run_no, source_file, count(*) AS records_read, count(*) FILTER (NOT is_valid) AS invalid_records,
    count(*) FILTER (is_valid AND is_first) AS valid_records,
    count(*) FILTER (is_valid AND NOT is_first) AS duplicates_removed
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_no, trip_key ORDER BY source_file) = 1 AS is_first
    FROM (SELECT 1 AS run_no, * FROM $raw_rows UNION ALL SELECT 2, * FROM $rows_after_resends)
)
GROUP BY ALL
