WITH $weather
SELECT station_code, $weather_fields, fetched_at,
    min(fetched_at) OVER (PARTITION BY station_code, valid_time_gmt) AS first_fetched_at
FROM observations
WHERE source = 'station_observations' AND valid_time_gmt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_code, valid_time_gmt ORDER BY fetched_at DESC, $weather_fields) = 1
