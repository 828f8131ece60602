WITH $matched
SELECT pickup_timestamp, pickup_location_id, drop_off_location_id, paid_amount, time_column, temperature, precipitation
FROM matched
