WITH $trips
SELECT $ride_columns FROM rides
