SELECT dolocationid, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS followed,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds, max(wait) FILTER (wait <= 3600) AS max_wait_seconds
FROM (
    SELECT ended.dolocationid,
        (epoch_us(begun.lpep_pickup_datetime) - epoch_us(ended.lpep_dropoff_datetime)) / 1e6 AS wait
    FROM $clean_trips ended
    ASOF LEFT JOIN $clean_trips begun
        ON begun.vendorid = ended.vendorid AND begun.pulocationid = ended.dolocationid
        AND begun.lpep_pickup_datetime >= ended.lpep_dropoff_datetime
)
GROUP BY dolocationid
