SELECT 'revenue_by_pickup_zone' AS report, position, * EXCLUDE (position) FROM $revenue_by_pickup_zone
UNION ALL BY NAME SELECT 'top_expensive_trips' AS report, * FROM $top_expensive_trips
UNION ALL BY NAME SELECT 'avg_tip_by_dropoff_borough' AS report, * FROM $avg_tip_by_dropoff_borough
