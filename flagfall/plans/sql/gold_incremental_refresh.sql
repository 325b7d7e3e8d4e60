WITH earlier AS (SELECT trip_date, pulocationid, count(*) AS trips FROM $clean_trips GROUP BY ALL)
SELECT trip_date, pulocationid, count(*) AS trip_count, sum(total_amount) AS total_revenue,
    coalesce(any_value(earlier.trips), 0) AS previous_trip_count
FROM (SELECT DISTINCT trip_key, trip_date, pulocationid, total_amount FROM $rows_after_resends WHERE is_valid)
LEFT JOIN earlier USING (trip_date, pulocationid)
GROUP BY ALL
