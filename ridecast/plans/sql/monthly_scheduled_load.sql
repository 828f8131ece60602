WITH $trips,
$weather,
files AS (
    SELECT file_month, count(*) AS staged_trips, bool_or(trip_distance < 0) AS has_bad_distance,
        count(*) FILTER (fare_amount >= 0 AND total_amount >= 0 AND NOT lacks_required) AS good_trips
    FROM trips
    GROUP BY ALL
), months AS (
    SELECT date_trunc('month', timezone('America/New_York', to_timestamp(valid_time_gmt))) AS month,
        count(*) AS staged, bool_or(temp_c NOT BETWEEN -100 AND 100) AS has_bad_temperature,
        count(*) FILTER ($has_weather_fields) AS good_observations
    FROM observations
    WHERE source = 'weather_observations'
    GROUP BY ALL
)
SELECT file_month, staged_trips, coalesce(staged, 0) AS staged_observations,
    CASE WHEN has_bad_temperature THEN 1 WHEN has_bad_distance THEN 2
        WHEN staged_observations < 24 * day(last_day(file_month)) THEN 3 END AS failed_check,
    if(failed_check IS NULL, good_trips, 0) AS rides_added,
    if(failed_check IS NULL, good_observations, 0) AS observations_added,
    (sum(rides_added) OVER (ORDER BY file_month))::BIGINT AS rides_stored
FROM files LEFT JOIN months ON month = date_trunc('month', file_month)
