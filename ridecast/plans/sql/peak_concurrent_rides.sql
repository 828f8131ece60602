WITH $study_hours,
events AS (
    SELECT pickup_timestamp AS instant, true AS is_pickup, (dropoff_timestamp > pickup_timestamp)::INT AS change
    FROM rides
    UNION ALL SELECT dropoff_timestamp, false, -1 FROM rides WHERE dropoff_timestamp > pickup_timestamp
), levels AS (
    SELECT time_bucket(INTERVAL 1 HOUR, instant) AS hour_start, sum(change) OVER (ORDER BY instant) AS under_way
    FROM events
    QUALIFY is_pickup
)
SELECT hour_start, count(*) AS pickups, max(under_way)::BIGINT AS peak_rides, wet AS rain
FROM levels LEFT JOIN weather_hours USING (hour_start)
GROUP BY ALL
