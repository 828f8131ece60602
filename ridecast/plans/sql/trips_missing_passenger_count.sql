WITH $trips
SELECT $trip_columns, file_month FROM trips WHERE passenger_count IS NULL
