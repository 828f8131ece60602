WITH $weather
SELECT station_code, $observation_columns, local_time FROM all_weather WHERE length(classification) <= 255
