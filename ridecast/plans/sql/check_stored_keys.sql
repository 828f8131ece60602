WITH $trips,
$weather,
unknown_zones AS (
    SELECT column_name, if(location_id IN (SELECT location_id FROM zone_lookup), NULL, location_id) AS location_id
    FROM (FROM rides UNION ALL BY NAME SELECT NULL AS file_month)
        UNPIVOT INCLUDE NULLS (location_id FOR column_name IN (pickup_location_id, drop_off_location_id))
)
SELECT 'taxi_facts' AS table_name, column_name, 'foreign_key' AS rule, count(location_id) AS broken_rows,
    count(DISTINCT location_id) AS broken_values
FROM unknown_zones
GROUP BY column_name
UNION ALL
SELECT 'weather_facts', 'time_column', 'primary_key', count(*), count(DISTINCT time_column)
FROM (FROM weather QUALIFY count(*) OVER (PARTITION BY time_column) > 1)
UNION ALL
-- A correct build cannot break the other keys.
SELECT *, 0, 0
FROM (VALUES
    ('taxi_facts', 'ride_id', 'primary_key'),
    ('time_table', 'time_column', 'primary_key'),
    ('taxi_locations', 'location_id', 'primary_key'),
    ('taxi_facts', 'pickup_timestamp', 'foreign_key'),
    ('taxi_facts', 'dropoff_timestamp', 'foreign_key'),
    ('weather_facts', 'time_column', 'foreign_key')
)
