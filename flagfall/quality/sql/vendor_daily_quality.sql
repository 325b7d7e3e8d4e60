WITH top_errors AS (
    SELECT vendorid, trip_date, error_type, count(*) AS error_rows
    FROM (SELECT vendorid, trip_date, unnest(errors) AS error_type FROM $raw_rows) JOIN $error_codes USING (error_type)
    GROUP BY vendorid, trip_date, error_type, rule_no
    QUALIFY row_number() OVER (PARTITION BY vendorid, trip_date ORDER BY error_rows DESC, rule_no) = 1
)
SELECT r.vendorid, r.trip_date, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
    sum(len(errors))::BIGINT AS error_count, invalid_rows / row_count AS invalid_share,
    any_value(error_type) AS top_error, coalesce(any_value(error_rows), 0) AS top_error_rows
FROM $raw_rows r
LEFT JOIN top_errors e ON e.vendorid IS NOT DISTINCT FROM r.vendorid AND e.trip_date IS NOT DISTINCT FROM r.trip_date
GROUP BY r.vendorid, r.trip_date
