SELECT * EXCLUDE (errors) FROM $tagged_rows WHERE len(errors) = 0
