WITH $trips,
$responses,
staged AS (SELECT * REPLACE (nullif(wx_phrase, '') AS wx_phrase) FROM fields WHERE is_last AND station_code IS NULL),
facts AS (SELECT to_timestamp(valid_time_gmt) AS time_column FROM staged WHERE $has_weather_fields),
gate AS (
    SELECT CASE WHEN EXISTS (FROM staged WHERE temp_c NOT BETWEEN -100 AND 100) THEN 1
        WHEN EXISTS (FROM trips WHERE trip_distance < 0) THEN 2
        WHEN (SELECT count(*) FROM staged) < 744 THEN 3 END AS failed_check
), counts (object_name, is_gated, row_count) AS (
    SELECT 'staging_taxi', false, count(*) FROM trips
    UNION ALL SELECT 'staging_weather', false, count(*) FROM staged
    UNION ALL SELECT 'taxi_locations', false, count(*) FROM zone_lookup
    UNION ALL SELECT 'taxi_facts', true, count(*) FROM rides
    UNION ALL SELECT 'weather_facts', true, count(*) FROM facts
    UNION ALL SELECT 'time_table', true, count(DISTINCT instant) FROM (
        SELECT unnest([pickup_timestamp, dropoff_timestamp]) AS instant FROM trips
        UNION ALL SELECT to_timestamp(valid_time_gmt) FROM staged
    )
    UNION ALL SELECT 'taxi_weather_facts', true, count(*) FROM rides SEMI JOIN facts
        ON time_column BETWEEN pickup_timestamp - INTERVAL 1 HOUR AND pickup_timestamp + INTERVAL 1 HOUR
)
SELECT object_name, if(is_gated AND (FROM gate) IS NOT NULL, 0, row_count) AS row_count, (FROM gate) AS failed_check
FROM counts
