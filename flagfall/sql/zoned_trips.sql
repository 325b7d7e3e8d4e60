-- The clean trips with the names of both ends.
SELECT t.*,
    p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
    d.borough AS dropoff_borough, d.zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM $clean_trips t
LEFT JOIN zone_lookup p ON p.locationid = t.pulocationid
LEFT JOIN zone_lookup d ON d.locationid = t.dolocationid
