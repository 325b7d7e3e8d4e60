SELECT * EXCLUDE (errors), array_to_string(errors, ',') AS _dq_errors FROM $tagged_rows WHERE len(errors) > 0
