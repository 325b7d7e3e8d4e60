SELECT pulocationid, dolocationid, count(*) AS approx_rows, (sum(approx_rows) OVER ())::BIGINT AS total_rows
FROM $valid_rows
GROUP BY pulocationid, dolocationid
QUALIFY approx_rows >= 0.002 * total_rows
