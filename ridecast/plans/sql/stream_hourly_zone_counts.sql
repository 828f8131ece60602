WITH $trips,
windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, *
    FROM rides
)
SELECT window_start, pickup_location_id, count(*) AS rides, sum(paid_amount)::DECIMAL(22, 2) AS paid_total
FROM windows
GROUP BY ALL
