SELECT pulocationid, trip_date, count(*) AS trip_count, sum(total_amount) AS total_revenue,
    sum(total_revenue) OVER (PARTITION BY pulocationid ORDER BY trip_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(total_revenue) OVER (PARTITION BY pulocationid, pickup_month ORDER BY trip_date) AS revenue_month_to_date
FROM $clean_trips
GROUP BY pulocationid, trip_date, pickup_month
