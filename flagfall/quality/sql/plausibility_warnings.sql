SELECT source_file, unnest(trip_key), warnings
FROM (
    SELECT *, concat_ws(',',
        if(round(trip_distance * 45 - micros / 1e6, 9) > 0, 'TOO_FAST', NULL),
        if(micros > 6 * 3600e6, 'TOO_LONG', NULL),
        if(fare_amount > 0, NULL, 'BAD_FARE'),
        if(tip_amount < 0, 'NEGATIVE_TIP', NULL),
        if(round(abs(total_amount - list_sum([0, fare_amount, tip_amount, extra, tolls_amount, surcharge_amount])), 9)
            > 0.005, 'TOTAL_MISMATCH', NULL)
    ) AS warnings
    FROM $valid_rows
)
WHERE warnings <> ''
