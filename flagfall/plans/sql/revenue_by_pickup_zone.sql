SELECT *, (row_number() OVER (ORDER BY total_revenue DESC, zone, borough))::INT AS position
FROM $zone_revenue
QUALIFY position <= 10
