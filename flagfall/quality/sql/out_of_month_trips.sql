SELECT source_file, pickup_month, months_late,
    CASE WHEN months_late > 0 THEN 'LATE' WHEN months_late < 0 THEN 'EARLY' WHEN months_late = 0 THEN 'IN_MONTH'
        ELSE 'UNKNOWN' END AS timing,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS file_share,
    min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup
FROM (SELECT *, date_diff('month', trip_date, (file_month || '-01')::DATE)::INT AS months_late FROM $raw_rows)
GROUP BY source_file, pickup_month, months_late
