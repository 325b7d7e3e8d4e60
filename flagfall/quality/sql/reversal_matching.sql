WITH reversals AS (
    SELECT vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, -total_amount AS amount,
        count(*) AS reversal_rows, min(source_file) AS reversal_file
    FROM $raw_rows
    WHERE total_amount < 0 AND micros IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT r.* EXCLUDE (reversal_file), count(c.source_file) AS charge_rows, count(c.source_file) > 0 AS matched,
    reversal_file, min(c.source_file) AS charge_file
FROM reversals r
LEFT JOIN $valid_rows c ON c.vendorid IS NOT DISTINCT FROM r.vendorid AND c.total_amount = r.amount
    AND c.lpep_pickup_datetime = r.lpep_pickup_datetime AND c.lpep_dropoff_datetime = r.lpep_dropoff_datetime
    AND c.pulocationid = r.pulocationid AND c.dolocationid = r.dolocationid
GROUP BY ALL
