SELECT unnest(trip_key), pickup_borough, pickup_zone, pickup_service_zone FROM $zoned_trips
