SELECT 'ERROR_RECORDS_BY_TYPE' AS metric_name, error_type, count(*) AS metric_value
FROM $quarantine_rows
GROUP BY error_type
