WITH $trips,
$weather,
$instants,
stored (table_name, instant) AS (
    SELECT 'taxi_facts', pickup_timestamp FROM rides
    UNION ALL SELECT 'weather_facts', time_column FROM weather
    UNION ALL SELECT 'time_table', time_column FROM instants
)
SELECT table_name, timezone('America/New_York', instant)::DATE AS local_date, count(*) AS row_count,
    min(instant) AS first_time, max(instant) AS last_time
FROM stored
GROUP BY ALL
