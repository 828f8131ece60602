WITH $trips,
$delivered_rides
SELECT service_date, $ride_columns FROM stored_rides
