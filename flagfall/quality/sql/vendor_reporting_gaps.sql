SELECT vendorid, lag(gap_end) OVER (PARTITION BY vendorid ORDER BY gap_end) AS gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM (SELECT DISTINCT vendorid, lpep_pickup_datetime AS gap_end FROM trips)
WHERE vendorid IS NOT NULL AND gap_end IS NOT NULL
QUALIFY gap_hours > 3
