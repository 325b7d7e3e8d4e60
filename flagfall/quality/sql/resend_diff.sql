SELECT *, CASE WHEN old_copies = 0 THEN 'ADDED' WHEN new_copies = 0 THEN 'REMOVED' ELSE 'RECOUNTED' END AS change_type
FROM (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
    FROM (
        SELECT *, false AS is_new FROM trips SEMI JOIN trip_resends USING (source_file)
        UNION ALL
        SELECT * EXCLUDE (congestion_fee), true FROM trip_resends SEMI JOIN trips USING (source_file)
    )
    GROUP BY ALL
)
WHERE old_copies <> new_copies
