WITH $trips,
$weather,
cells (table_name, cell) AS (
    SELECT 'trip_records', to_json(trips) FROM trips
    UNION ALL SELECT 'trip_deliveries', to_json(deliveries) FROM deliveries
    UNION ALL SELECT source, to_json(observations) FROM observations
    UNION ALL SELECT 'zone_lookup', to_json(zone_lookup) FROM zone_lookup
    UNION ALL SELECT 'zone_releases', to_json(zone_releases) FROM zone_releases
    UNION ALL SELECT 'weather_responses', to_json(weather_responses) FROM weather_responses
    UNION ALL SELECT 'station_responses', to_json(station_responses) FROM station_responses
    UNION ALL SELECT 'landing_lines', to_json(landing_lines) FROM landing_lines
)
SELECT table_name, column_name, count(cell) AS row_count, count(cell ->> column_name) AS present,
    present = row_count AS complete
FROM information_schema.columns LEFT JOIN cells USING (table_name)
WHERE regexp_matches(table_name, '^(trip|zone|weather|station|landing)_')
GROUP BY table_name, column_name
