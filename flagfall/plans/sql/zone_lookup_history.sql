-- Every id is looked up in every edition, and a version starts wherever the answer changes.
WITH listed AS (SELECT *, struct_pack(borough, zone, service_zone) AS names FROM $edition_zones),
changes AS (
    SELECT locationid, edition_date, names
    FROM (SELECT DISTINCT locationid FROM listed)
    CROSS JOIN (SELECT DISTINCT edition_date FROM zone_csv_lines)
    LEFT JOIN listed USING (locationid, edition_date)
    QUALIFY names IS DISTINCT FROM lag(names) OVER (PARTITION BY locationid ORDER BY edition_date)
)
SELECT locationid, edition_date AS valid_from,
    lead(edition_date) OVER (PARTITION BY locationid ORDER BY edition_date) AS valid_to,
    names.borough, names.zone, names.service_zone, valid_to IS NULL AS is_current
FROM changes
QUALIFY names IS NOT NULL
