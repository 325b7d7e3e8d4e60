WITH grid AS (
    SELECT borough, week_trips, iso_weekday::INT AS iso_weekday, pickup_hour::INT AS pickup_hour
    FROM (SELECT pickup_borough AS borough, count(*) AS week_trips FROM $zoned_trips GROUP BY ALL),
        range(1, 8) AS weekdays (iso_weekday), range(24) AS clock (pickup_hour)
)
SELECT borough, iso_weekday, pickup_hour, count(total_amount) AS trip_count, avg(total_amount) AS avg_ticket,
    count(total_amount) / week_trips AS week_share
FROM grid
LEFT JOIN $zoned_trips ON pickup_borough IS NOT DISTINCT FROM borough AND isodow(trip_date) = iso_weekday
    AND hour(lpep_pickup_datetime) = pickup_hour
GROUP BY borough, iso_weekday, pickup_hour, week_trips
