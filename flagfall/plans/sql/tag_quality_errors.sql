SELECT source_file, unnest(trip_key), coalesce(array_to_string(errors, ','), '') AS _dq_errors,
    len(errors)::INT AS error_count, is_valid
FROM $raw_rows
