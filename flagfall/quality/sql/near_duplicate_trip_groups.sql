WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY lpep_pickup_datetime, lpep_dropoff_datetime, payment_type) AS id,
        (vendorid, pulocationid, dolocationid, trip_distance, total_amount) AS ride
    FROM $clean_trips
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM numbered a JOIN numbered b USING (ride)
    WHERE abs(epoch_us(a.lpep_pickup_datetime) - epoch_us(b.lpep_pickup_datetime)) <= 60e6
        AND abs(epoch_us(a.lpep_dropoff_datetime) - epoch_us(b.lpep_dropoff_datetime)) <= 60e6
), reachable AS (
    SELECT id, other FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT unnest(t.trip_key), group_size, leader.lpep_pickup_datetime AS leader_pickup,
    leader.lpep_dropoff_datetime AS leader_dropoff, t.id = leader.id AS is_leader
FROM (SELECT id, count(*) AS group_size, min(other) AS leader_id FROM reachable GROUP BY id) g
JOIN numbered t ON t.id = g.id
JOIN numbered leader ON leader.id = g.leader_id
WHERE group_size > 1
