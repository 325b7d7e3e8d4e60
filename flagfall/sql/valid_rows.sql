-- The rows that pass every rule, repeats included.
SELECT * FROM $raw_rows WHERE is_valid
