WITH $weather,
keys AS (
    SELECT source AS table_name, if(source = 'station_observations', station_code, '') AS station_code,
        valid_time_gmt AS key_value, count(*) AS row_count, count(DISTINCT ($weather_fields)) AS versions
    FROM observations
    GROUP BY ALL
    UNION ALL
    SELECT 'zone_lookup', '', location_id, count(*), count(DISTINCT zone_lookup) FROM zone_lookup GROUP BY location_id
)
SELECT * FROM keys WHERE row_count > 1 OR key_value IS NULL
