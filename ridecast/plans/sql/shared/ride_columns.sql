pickup_timestamp, dropoff_timestamp, passenger_count, trip_distance,
pickup_location_id, drop_off_location_id, fare_amount, paid_amount
