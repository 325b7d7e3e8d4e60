SELECT 'green_taxi_trips' AS dataset, 'silver' AS layer, metric_name, error_type, metric_value,
    (row_number() OVER (ORDER BY metric_name, error_type))::INT AS position
FROM (FROM $row_counts UNION ALL BY NAME FROM $error_counts)
