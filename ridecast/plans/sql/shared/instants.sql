instants AS (
    SELECT time_column, timezone('America/New_York', time_column) AS local_time
    FROM (
        SELECT pickup_timestamp AS time_column FROM trips
        UNION SELECT dropoff_timestamp FROM trips
        UNION SELECT to_timestamp(valid_time_gmt) FROM weather_observations
    )
    WHERE time_column IS NOT NULL
)
