WITH $trips
SELECT file_month, $ride_columns FROM rides
