SELECT * RENAME (source_file AS _source_file) FROM trips WHERE lpep_pickup_datetime >= lpep_dropoff_datetime
