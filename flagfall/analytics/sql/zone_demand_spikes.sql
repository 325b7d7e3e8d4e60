WITH hourly AS (
    SELECT pulocationid, date_trunc('hour', lpep_pickup_datetime) AS hour_start, count(*) AS trip_count,
        sum(total_amount) AS total_revenue
    FROM $clean_trips
    GROUP BY ALL
)
SELECT h.pulocationid, h.hour_start, h.trip_count, coalesce(sum(other.trip_count), 0) / 4 AS usual_count,
    h.trip_count - usual_count AS extra_trips, h.total_revenue
FROM hourly h
LEFT JOIN hourly other ON other.pulocationid = h.pulocationid
    AND abs(date_diff('hour', other.hour_start, h.hour_start)) IN (168, 336)
WHERE h.trip_count >= 4
GROUP BY h.pulocationid, h.hour_start, h.trip_count, h.total_revenue
HAVING h.trip_count > 3 * usual_count
