SELECT pulocationid, dolocationid, count(*) AS trip_count, quantile_cont(micros / 1e6, 0.5) AS p50_seconds,
    quantile_cont(micros / 1e6, 0.9) AS p90_seconds, quantile_cont(micros / 1e6, 0.99) AS p99_seconds
FROM $clean_trips
GROUP BY ALL
