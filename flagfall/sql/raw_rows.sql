-- The rows of the current deliveries.
SELECT * FROM $delivered_rows WHERE table_name = 'trips'
