SELECT unnest(trip_key), dropoff_borough, dropoff_zone, dropoff_service_zone FROM $zoned_trips
