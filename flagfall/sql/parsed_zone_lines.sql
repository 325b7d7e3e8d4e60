-- The non-blank data lines of every lookup edition, split into fields.
SELECT edition_date, line_no, len(fields) AS field_count,
    if(regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS BIGINT), NULL) AS locationid,
    fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM zone_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)
