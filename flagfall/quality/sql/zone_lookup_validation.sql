WITH problems AS (
    SELECT edition_date, line_no, locationid, unnest([
        if(field_count <> 4, 'FIELD_COUNT', NULL),
        CASE WHEN locationid IS NULL THEN 'BAD_ID'
            WHEN row_number() OVER same_id = 1 THEN NULL
            WHEN names = first(names) OVER same_id THEN 'REPEATED_ID'
            ELSE 'CLASHING_ID' END
    ]) AS problem
    FROM (SELECT *, [ifnull(borough, ''), ifnull(zone, ''), ifnull(service_zone, '')] AS names FROM $parsed_zone_lines)
    WINDOW same_id AS (PARTITION BY edition_date, locationid ORDER BY line_no)
)
SELECT edition_date, line_no, problem, locationid,
    (SELECT count(*) FROM trips WHERE locationid IN (pulocationid, dolocationid)) AS trip_rows
FROM problems
WHERE problem IS NOT NULL
