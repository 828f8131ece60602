WITH $trips,
$weather,
cells AS (
    SELECT 'trip_records' AS table_name, to_json(trips) AS cell FROM trips
    UNION ALL SELECT 'trip_deliveries', to_json(deliveries) FROM deliveries
    UNION ALL SELECT source, to_json(observations) FROM observations
    UNION ALL SELECT 'zone_releases', to_json(zone_releases) FROM zone_releases
), limits (table_names, column_names, max_length) AS (
    VALUES
        (['trip_records', 'trip_deliveries'],
            ['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'trip_distance', 'pulocationid', 'dolocationid'], NULL),
        (['trip_records', 'trip_deliveries'], ['store_and_fwd_flag'], 1),
        (['weather_observations', 'station_observations'], string_split('$weather_fields', ', '), NULL),
        (['weather_observations', 'station_observations'], ['wx_phrase'], 255),
        (['zone_releases'], ['borough', 'zone_name', 'service_zone'], 255)
), checks AS (
    SELECT unnest(column_names) AS column_name, * FROM (SELECT unnest(table_names) AS table_name, * FROM limits)
)
SELECT table_name, column_name, if(max_length IS NULL, 'not_null', 'max_length') AS rule, count(cell) AS checked,
    count(cell) FILTER (
        if(max_length IS NULL, (cell ->> column_name) IS NULL, length(cell ->> column_name) > max_length)
    ) AS violations
FROM checks LEFT JOIN cells USING (table_name)
GROUP BY ALL
