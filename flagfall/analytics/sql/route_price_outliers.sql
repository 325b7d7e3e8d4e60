SELECT unnest(trip_key), route_trips, q1_amount, q3_amount
FROM $clean_trips
JOIN (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
        list(total_amount ORDER BY total_amount)[ceil(count(*) / 4)::INT] AS q1_amount,
        list(total_amount ORDER BY total_amount)[ceil(3 * count(*) / 4)::INT] AS q3_amount
    FROM $clean_trips
    GROUP BY pulocationid, dolocationid
) USING (pulocationid, dolocationid)
WHERE route_trips >= 8 AND round(total_amount, 9) > round(q3_amount + 3 * (q3_amount - q1_amount), 9)
