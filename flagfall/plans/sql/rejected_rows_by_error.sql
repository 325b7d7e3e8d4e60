SELECT * EXCLUDE (errors), unnest(errors) AS error_type FROM $tagged_rows
