UNPIVOT (
    SELECT count(*) AS TOTAL_RECORDS,
        count(DISTINCT trip_key) FILTER (is_valid) AS VALID_RECORDS,
        count(*) FILTER (NOT is_valid) AS INVALID_RECORDS,
        count(*) FILTER (is_valid) - VALID_RECORDS AS DUPLICATES_REMOVED
    FROM $raw_rows
) ON COLUMNS(*) INTO NAME metric_name VALUE metric_value
