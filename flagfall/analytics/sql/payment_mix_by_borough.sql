SELECT pickup_month, pickup_borough AS borough, count(*) AS trip_count,
    count(*) FILTER (payment_type = 1) AS credit_card, count(*) FILTER (payment_type = 2) AS cash,
    count(*) FILTER (payment_type = 3) AS no_charge, count(*) FILTER (payment_type = 4) AS dispute,
    count(*) FILTER (payment_type = 6) AS voided_trip,
    count(*) FILTER (payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4, 6)) AS unknown_payment,
    coalesce(sum(total_amount) FILTER (payment_type = 1) / sum(total_amount), 0) AS card_revenue_share
FROM $zoned_trips
GROUP BY ALL
