SELECT * RENAME (source_file AS _source_file) FROM trips WHERE lpep_dropoff_datetime IS NULL
