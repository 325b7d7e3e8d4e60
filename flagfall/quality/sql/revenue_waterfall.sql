WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY trip_key) = 1 AS is_first FROM $raw_rows
), paired AS (
    SELECT *,
        count(*) FILTER (is_valid AND is_first) OVER (charge ROWS UNBOUNDED PRECEDING)
            <= count(*) FILTER (total_amount < 0 AND is_first) OVER charge AS is_reversed
    FROM marked
    WINDOW charge AS (
        PARTITION BY vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
            abs(total_amount))
)
SELECT pickup_month,
    coalesce(sum(total_amount), 0) AS delivered_amount,
    coalesce(sum(total_amount) FILTER (NOT is_valid), 0) AS rejected_amount,
    coalesce(sum(total_amount) FILTER (is_valid AND NOT is_first), 0) AS repeated_amount,
    coalesce(sum(total_amount) FILTER (is_valid AND is_first), 0) AS reported_revenue,
    coalesce(sum(total_amount) FILTER (is_valid AND is_first AND is_reversed), 0) AS reversed_amount,
    coalesce(sum(total_amount) FILTER (is_valid AND is_first AND NOT is_reversed), 0) AS net_revenue
FROM paired
GROUP BY pickup_month
