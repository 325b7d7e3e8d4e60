SELECT e.edition_date, zone, borough, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM $clean_trips t
ASOF LEFT JOIN (SELECT DISTINCT edition_date FROM zone_csv_lines) e ON t.trip_date >= e.edition_date
LEFT JOIN $edition_zones z ON z.edition_date = e.edition_date AND z.locationid = t.pulocationid
GROUP BY ALL
