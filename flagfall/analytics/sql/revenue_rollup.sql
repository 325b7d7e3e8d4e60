SELECT CASE grouping(pickup_month, pickup_borough, pickup_zone)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
    pickup_month, pickup_borough AS borough, pickup_zone AS zone, count(*) AS trip_count,
    sum(total_amount) AS total_revenue, avg(total_amount) AS avg_ticket, count(DISTINCT trip_date) AS active_days
FROM $zoned_trips
GROUP BY ROLLUP (pickup_month, pickup_borough, pickup_zone)
HAVING trip_count > 0
