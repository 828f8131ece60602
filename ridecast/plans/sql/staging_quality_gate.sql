WITH results (load_name, check_no, result) AS (
    SELECT 'monthly', 1, count(*) FILTER (temp_c NOT BETWEEN -100 AND 100) FROM weather_observations
    UNION ALL SELECT 'monthly', 2, count(*) FILTER (trip_distance < 0) FROM trip_records
    UNION ALL SELECT 'monthly', 3, if(count(*) < 744, 1, 0) FROM weather_observations
    UNION ALL SELECT 'feeds', 1, count(*) FILTER (temp_c NOT BETWEEN -100 AND 100) FROM station_observations
    UNION ALL SELECT 'feeds', 2, count(*) FILTER (trip_distance < 0) FROM trip_deliveries
    UNION ALL SELECT 'feeds', 3, if(count(*) < 744, 1, 0) FROM station_observations
)
SELECT *, result = 0 AS passed,
    result > 0 AND sum(result) OVER (PARTITION BY load_name ORDER BY check_no) = result AS stops_load
FROM results
