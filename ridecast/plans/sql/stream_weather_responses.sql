WITH $responses
SELECT station_code, $weather_fields, response_id
FROM fields
WHERE station_code IS NOT NULL AND valid_time_gmt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_code, valid_time_gmt ORDER BY fetched_at DESC, response_id DESC, record_no DESC
) = 1
