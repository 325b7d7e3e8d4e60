WITH present AS (
    SELECT 'trips' AS table_name, column_name, column_type FROM (DESCRIBE trips)
    UNION ALL SELECT 'trip_resends', column_name, column_type FROM (DESCRIBE trip_resends)
    UNION ALL SELECT 'trip_archive', column_name, column_type FROM (DESCRIBE trip_archive)
), expected AS (
    SELECT unnest(['trips', 'trip_resends', 'trip_archive']) AS table_name, column_name, column_type AS expected_type
    FROM (DESCRIBE trips)
), cells AS (
    UNPIVOT (
        SELECT 'trips' AS table_name, COLUMNS(*)::VARCHAR FROM trips
        UNION ALL BY NAME SELECT 'trip_resends' AS table_name, COLUMNS(*)::VARCHAR FROM trip_resends
        UNION ALL BY NAME SELECT 'trip_archive' AS table_name, COLUMNS(*)::VARCHAR FROM trip_archive
    ) ON COLUMNS(* EXCLUDE (table_name, source_file)) INTO NAME column_name VALUE cell
), counts AS (
    SELECT table_name, source_file, column_name, count(*) AS filled,
        count(try_cast(number AS BIGINT)) FILTER (number = floor(number)) AS whole
    FROM (SELECT *, try_cast(cell AS DOUBLE) AS number FROM cells)
    GROUP BY ALL
)
SELECT table_name, source_file, column_name,
    CASE WHEN column_type IS NULL THEN 'MISSING' WHEN expected_type IS NULL THEN 'EXTRA'
        WHEN column_type <> expected_type THEN 'TYPE_DIFFERS' ELSE 'OK' END AS status,
    row_count, row_count - coalesce(filled, 0) AS null_rows,
    if(column_type = 'DOUBLE' AND expected_type = 'BIGINT', coalesce(filled - whole, 0), 0) AS unfit_rows
FROM (FROM present FULL JOIN expected USING (table_name, column_name))
JOIN (SELECT table_name, source_file, count(*) AS row_count FROM $delivered_rows GROUP BY ALL) USING (table_name)
LEFT JOIN counts USING (table_name, source_file, column_name)
WHERE column_name <> 'source_file'
