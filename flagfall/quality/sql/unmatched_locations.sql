WITH ends AS (
    SELECT source_file, lpep_pickup_datetime, unnest(['pickup', 'dropoff']) AS trip_end,
        unnest([pulocationid, dolocationid]) AS locationid
    FROM trips
)
SELECT trip_end, locationid, 'NOT_IN_LOOKUP' AS finding, count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup
FROM ends ANTI JOIN zone_lookup USING (locationid)
WHERE locationid IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT trip_end, locationid, 'NEVER_USED', 0, 0, NULL, NULL
FROM (SELECT unnest(['pickup', 'dropoff']) AS trip_end, locationid FROM zone_lookup)
ANTI JOIN ends USING (trip_end, locationid)
