-- The rows once each resent file has replaced its earlier version.
SELECT * FROM $delivered_rows
WHERE table_name = 'trip_resends'
    OR table_name = 'trips' AND source_file NOT IN (SELECT source_file FROM trip_resends)
