SELECT error_type,
    (SELECT count(*) FROM $raw_rows WHERE error_type IN errors) AS rows_before,
    (SELECT count(*) FROM $rows_after_resends WHERE error_type IN errors) AS rows_after
FROM $error_codes
