-- Holds for doubles that print without an exponent: zero, and 0.001 up to 10,000,000.
SELECT source_file, lpep_pickup_datetime, pulocationid,
    sha256(array_to_string(list_transform(cells, lambda cell:
        CASE WHEN cell IN ('nan', '-nan') THEN 'NaN' WHEN cell = 'inf' THEN 'Infinity'
            WHEN cell = '-inf' THEN '-Infinity' ELSE coalesce(cell, '__NULL__') END
    ), '||')) AS _record_hash
FROM (
    SELECT *, [vendorid::TEXT, lpep_pickup_datetime::TEXT, lpep_dropoff_datetime::TEXT, pulocationid::TEXT,
        dolocationid::TEXT, trip_distance::TEXT, fare_amount::TEXT, tip_amount::TEXT, total_amount::TEXT,
        payment_type::TEXT, passenger_count::TEXT, ratecodeid::TEXT, store_and_fwd_flag, extra::TEXT,
        tolls_amount::TEXT, surcharge_amount::TEXT] AS cells
    FROM trips
)
