WITH cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (source_file))::VARCHAR FROM trips) ON COLUMNS(*) INTO NAME column_name VALUE cell
), typed AS (
    SELECT column_name, cell,
        if(column_type IN ('BIGINT', 'DOUBLE'), try_cast(cell AS DOUBLE), NULL) AS number,
        if(column_type = 'TIMESTAMP', try_cast(cell AS TIMESTAMP), NULL) AS moment,
        if(column_type = 'VARCHAR', cell, NULL) AS words
    FROM (DESCRIBE trips) LEFT JOIN cells USING (column_name)
    WHERE column_name <> 'source_file'
)
SELECT column_name, (SELECT count(*) FROM trips) AS row_count, (SELECT count(*) FROM trips) - count(cell) AS null_count,
    count(DISTINCT (number, moment, words)) FILTER (cell IS NOT NULL) AS distinct_count,
    max(copies) AS top_value_rows, min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    min(moment) AS min_time, max(moment) AS max_time, max(length(words))::INT AS max_length
FROM (SELECT *, count(cell) OVER (PARTITION BY column_name, number, moment, words) AS copies FROM typed)
GROUP BY column_name
