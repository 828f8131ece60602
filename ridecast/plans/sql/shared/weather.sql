-- The observations of all stations with NaN as null, the complete ones as facts, and the city's facts.
observations AS (
    SELECT * REPLACE (
        if(pressure::VARCHAR LIKE '%nan', NULL, pressure) AS pressure,
        if(precip_hrly::VARCHAR LIKE '%nan', NULL, precip_hrly) AS precip_hrly
    )
    FROM (
        SELECT 'CITY' AS station_code, 'weather_observations' AS source, * FROM weather_observations
        UNION ALL BY NAME
        SELECT 'station_observations' AS source, * FROM station_observations
    )
), all_weather AS (
    SELECT station_code, source, to_timestamp(valid_time_gmt) AS time_column, temp_c AS temperature,
        dewpt AS dewpoint_temperature, rh AS relative_humidity, pressure, wspd AS windspeed,
        precip_hrly AS precipitation, feels_like, wx_phrase AS classification,
        timezone('America/New_York', time_column) AS local_time
    FROM observations
    WHERE $has_weather_fields
),
weather AS (SELECT * FROM all_weather WHERE source = 'weather_observations'),
reports AS (SELECT time_column, bool_or(precipitation > 0) AS wet FROM weather GROUP BY ALL)
