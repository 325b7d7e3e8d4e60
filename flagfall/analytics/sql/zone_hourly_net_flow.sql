SELECT locationid, hour_start, count(*) FILTER (flow = -1) AS departures, count(*) FILTER (flow = 1) AS arrivals,
    sum(flow)::BIGINT AS net_flow,
    (sum(net_flow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM (
    SELECT pulocationid AS locationid, date_trunc('hour', lpep_pickup_datetime) AS hour_start, -1 AS flow FROM $clean_trips
    UNION ALL
    SELECT dolocationid, date_trunc('hour', lpep_dropoff_datetime), 1 FROM $clean_trips
)
GROUP BY locationid, hour_start
