WITH binned AS (
    SELECT 'total_amount' AS measure, file_month, least(floor(total_amount / 5), 20) AS own_bin FROM $valid_rows
    UNION ALL SELECT 'trip_distance', file_month, least(floor(trip_distance), 20) FROM $valid_rows
), shares AS (
    SELECT measure, file_month, bin, count(*) AS row_count,
        (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 10.5) AS share
    FROM binned, range(21) AS bins (bin)
    WHERE file_month IS NOT NULL
    GROUP BY ALL
)
SELECT p.measure, p.file_month AS source_year_month, p.row_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares p
LEFT JOIN shares q ON q.measure = p.measure AND q.bin = p.bin
    AND q.file_month = strftime((p.file_month || '-01')::DATE - 1, '%Y-%m')
GROUP BY ALL
