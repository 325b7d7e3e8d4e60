SELECT unnest(['NULL_PICKUP_DATETIME', 'NULL_DROPOFF_DATETIME', 'INVALID_TRIP_DURATION', 'NULL_TRIP_DISTANCE',
    'NEGATIVE_TRIP_DISTANCE', 'NULL_TOTAL_AMOUNT', 'INVALID_TOTAL_AMOUNT', 'NULL_PICKUP_LOCATION_ID',
    'NULL_DROPOFF_LOCATION_ID']) AS error_type, unnest(range(9)) AS rule_no
