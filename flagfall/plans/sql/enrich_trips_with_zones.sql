SELECT unnest(trip_key), pickup_borough, pickup_zone, pickup_service_zone,
    dropoff_borough, dropoff_zone, dropoff_service_zone, trip_date,
    strftime(lpep_pickup_datetime, '%H:%M:%S') AS pickup_time,
    CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute'
        WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END AS payment_label
FROM $zoned_trips
