WITH bronze AS (
    SELECT true AS is_stored, * FROM $raw_rows UNION ALL SELECT false, * FROM $rows_after_resends
), clean AS (
    FROM bronze WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY is_stored, trip_key ORDER BY source_file, fare_amount, tip_amount) = 1
), contents AS (
    SELECT is_stored, 'silver_valid' AS table_name, source_file AS table_part, trip_key, fare_amount, tip_amount
    FROM clean
    UNION ALL BY NAME
    SELECT is_stored, 'silver_quarantine' AS table_name, unnest(errors) AS table_part, source_file, trip_key,
        fare_amount, tip_amount, passenger_count, ratecodeid, store_and_fwd_flag, extra, tolls_amount, surcharge_amount
    FROM bronze
    UNION ALL BY NAME
    SELECT is_stored, 'daily_revenue' AS table_name, trip_date::VARCHAR AS table_part, pulocationid,
        count(*) AS trip_count, round(round(fsum(total_amount), 6) * 100) AS cents
    FROM clean
    GROUP BY ALL
), tallies AS (
    SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS stored, count(*) FILTER (NOT is_stored) AS expected
    FROM contents
    GROUP BY ALL
)
SELECT table_name, table_part, sum(stored)::BIGINT AS stored_rows, sum(expected)::BIGINT AS expected_rows,
    sum(greatest(expected - stored, 0))::BIGINT AS missing_rows,
    sum(greatest(stored - expected, 0))::BIGINT AS surplus_rows,
    bool_and(stored = expected) AS consistent
FROM tallies
GROUP BY ALL
