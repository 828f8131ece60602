WITH $trips,
$instants,
trip_keys AS (
    SELECT if(file_month IS NULL, 'trip_deliveries', 'trip_records') AS table_name,
        unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid', 'dolocationid']) AS column_name,
        unnest([epoch_us(pickup_timestamp), epoch_us(dropoff_timestamp), pulocationid, dolocationid]) AS value
    FROM (FROM all_trips UNION ALL BY NAME SELECT unnest([NULL, DATE 'epoch']) AS file_month)
), keys AS (
    SELECT *, if(column_name LIKE '%locationid', value IN (SELECT location_id FROM zone_lookup),
        value IN (SELECT epoch_us(time_column) FROM instants)) AS is_known
    FROM (
        FROM trip_keys
        UNION ALL SELECT 'weather_observations', 'valid_time_gmt', valid_time_gmt * 1000000 FROM weather_observations
        UNION ALL SELECT 'weather_observations', 'valid_time_gmt', NULL
    )
)
SELECT table_name, column_name, count(value) AS checked, count(value) FILTER (NOT is_known) AS orphans,
    count(DISTINCT value) FILTER (NOT is_known) AS orphan_values
FROM keys
GROUP BY ALL
