-- What each edition says about each id.
SELECT * FROM $parsed_zone_lines
WHERE locationid IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY edition_date, locationid)
