WITH $trips
SELECT tpep_pickup_datetime AS pickup_timestamp, tpep_dropoff_datetime AS dropoff_timestamp, passenger_count,
    trip_distance, pulocationid AS pickup_location_id, dolocationid AS drop_off_location_id, ratecodeid AS rate_code,
    payment_type, fare_amount, total_amount AS paid_amount
FROM trips
