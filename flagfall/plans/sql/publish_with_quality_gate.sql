WITH decisions AS (
    SELECT source_file, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
        invalid_rows / row_count AS invalid_share, if(20 * invalid_rows <= row_count, 'PUBLISHED', 'HELD') AS status
    FROM $raw_rows
    GROUP BY source_file
), credits AS (
    SELECT min(source_file) AS source_file
    FROM $valid_rows JOIN decisions USING (source_file)
    WHERE status = 'PUBLISHED'
    GROUP BY trip_key
)
SELECT *, (SELECT count(*) FROM credits WHERE credits.source_file = decisions.source_file) AS published_trips
FROM decisions
