WITH rejects AS (
    SELECT source_file, errors, errors = ['NEGATIVE_TRIP_DISTANCE'] AS released,
        struct_update(trip_key, trip_distance := abs(trip_distance)) AS trip_key
    FROM $raw_rows
    WHERE NOT is_valid
), credits AS (
    SELECT min(source_file) AS source_file
    FROM rejects ANTI JOIN $valid_rows USING (trip_key)
    WHERE released
    GROUP BY trip_key
)
SELECT source_file, count(*) AS rejected_rows, count(*) FILTER ('NEGATIVE_TRIP_DISTANCE' IN errors) AS repaired_rows,
    count(*) FILTER (released) AS released_rows, count(*) FILTER (NOT released) AS still_rejected,
    (SELECT count(*) FROM credits WHERE credits.source_file = rejects.source_file) AS new_trips
FROM rejects
GROUP BY source_file
