SELECT trip_date, pickup_time, pickup_zone, dropoff_zone,
    coalesce(round(try_cast(w.trip_distance::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, w.trip_distance) AS trip_distance,
    coalesce(round(try_cast(w.total_amount::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, w.total_amount) AS total_amount,
    payment_label AS payment_type,
    (row_number() OVER (ORDER BY w.total_amount DESC, trip_date))::INT AS position
FROM (
    SELECT DISTINCT ON (trip_date) * FROM $enrich_trips_with_zones
    ORDER BY total_amount DESC, lpep_pickup_datetime, vendorid, lpep_dropoff_datetime, pulocationid, dolocationid,
        trip_distance, payment_type
) w
