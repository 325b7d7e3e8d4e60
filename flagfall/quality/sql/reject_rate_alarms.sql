WITH metrics AS (
    SELECT quality_run_id, metric_name, error_type, max(metric_value) AS amount
    FROM quality_log
    WHERE dataset = 'green_taxi_trips'
    GROUP BY ALL
), rates AS (
    SELECT c.error_type, coalesce(e.amount, 0) / t.amount AS rate
    FROM $error_codes c
    LEFT JOIN metrics t ON t.metric_name = 'TOTAL_RECORDS' AND t.error_type IS NULL AND t.amount > 0
    LEFT JOIN metrics e ON e.metric_name = 'ERROR_RECORDS_BY_TYPE' AND e.error_type = c.error_type
        AND e.quality_run_id = t.quality_run_id
)
SELECT *, coalesce(current_rate > mean_rate + 3 * stddev_rate, false) AS alarm
FROM (
    SELECT error_type, (SELECT avg((error_type IN errors)::INT) FROM $raw_rows) AS current_rate,
        count(rate) AS history_runs, avg(rate) AS mean_rate, stddev_samp(rate) AS stddev_rate
    FROM rates
    GROUP BY error_type
)
