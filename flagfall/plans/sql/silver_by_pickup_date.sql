SELECT trip_date AS pickup_date, count(*) AS trip_count, sum(total_amount) AS total_revenue,
    min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup
FROM $clean_trips
GROUP BY ALL
