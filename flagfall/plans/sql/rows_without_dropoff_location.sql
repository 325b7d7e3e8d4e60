SELECT * RENAME (source_file AS _source_file) FROM trips WHERE dolocationid IS NULL
