SELECT pulocationid AS from_id, dolocationid AS to_id,
    ceil(list(micros ORDER BY micros)[ceil(count(*) / 2)::INT] / 1e6)::BIGINT AS seconds
FROM $clean_trips
WHERE from_id <> to_id
    AND from_id IN (SELECT locationid FROM zone_lookup) AND to_id IN (SELECT locationid FROM zone_lookup)
GROUP BY pulocationid, dolocationid
HAVING count(*) >= 3
