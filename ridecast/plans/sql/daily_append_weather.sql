WITH $trips,
$weather,
$instants,
$responses,
dated AS (
    SELECT * REPLACE (coalesce(station_code, 'CITY') AS station_code), to_timestamp(valid_time_gmt) AS time_column,
        timezone('America/New_York', time_column) AS local_time, local_time::DATE = request_date AS is_of_day,
        is_of_day AND $has_weather_fields AS is_fact
    FROM fields
), accepted AS (
    SELECT station_code, request_date, fetched_at, response_id
    FROM dated
    GROUP BY station_code, request_date, fetched_at, response_id
    HAVING count(*) FILTER (temp_c NOT BETWEEN -100 AND 100) = 0 AND bool_or(is_fact)
        AND 3600 * count(*) FILTER (is_of_day) >= epoch(timezone('America/New_York', (request_date + 1)::TIMESTAMP))
            - epoch(timezone('America/New_York', request_date::TIMESTAMP))
), latest AS (
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY station_code, request_date ORDER BY fetched_at DESC, response_id DESC) = 1
), appended AS (
    SELECT station_code, time_column, local_time
    FROM dated SEMI JOIN latest USING (station_code, request_date, fetched_at, response_id)
    WHERE is_fact
),
stored_instants AS (FROM instants UNION SELECT time_column, local_time FROM appended),
stored_weather AS (
    SELECT station_code, time_column, local_time
    FROM weather
    WHERE local_time::DATE NOT IN (SELECT request_date FROM latest WHERE station_code = 'CITY')
    UNION ALL FROM appended
),
stored_rides AS (FROM rides),
stored_zones AS (FROM zone_lookup),
$control_totals
SELECT * FROM control_totals
