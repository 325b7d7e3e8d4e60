SELECT * RENAME (source_file AS _source_file) FROM trips WHERE total_amount IS NULL
