SELECT vendorid, codes AS errors, count(*) AS row_count, sum(if(total_amount > 0, total_amount, 0)) AS held_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY vendorid) AS vendor_share
FROM (SELECT vendorid, total_amount, array_to_string(errors, ',') AS codes FROM $raw_rows WHERE NOT is_valid)
GROUP BY vendorid, codes
