$trips,
$weather,
weather_hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, time_column) AS hour_start, bool_or(precipitation > 0) AS wet,
        avg(temperature) AS temperature
    FROM weather
    GROUP BY ALL
), zone_hours AS (
    SELECT hour_start, timezone('America/New_York', hour_start) AS local_time, wet, temperature, pickup_location_id,
        count(*) AS rides
    FROM rides JOIN weather_hours ON hour_start = time_bucket(INTERVAL 1 HOUR, pickup_timestamp)
    GROUP BY ALL
)
