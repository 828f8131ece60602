WITH $trips,
$weather,
onsets AS (
    SELECT time_column AS onset_time
    FROM reports
    WINDOW timeline AS (ORDER BY time_column)
    QUALIFY wet AND NOT lag(wet) OVER timeline AND time_column <= lag(time_column) OVER timeline + INTERVAL 1 HOUR
), hours AS (
    SELECT onset_time, unnest([-3, -2, -1, 0, 1, 2]) AS hour_offset FROM onsets
)
SELECT onset_time, hour_offset, count(paid_amount) AS rides, coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_total
FROM hours LEFT JOIN rides
    ON pickup_timestamp >= onset_time + to_hours(hour_offset)
    AND pickup_timestamp < onset_time + to_hours(hour_offset + 1)
GROUP BY ALL
