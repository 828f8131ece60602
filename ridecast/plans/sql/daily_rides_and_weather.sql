WITH $trips,
$weather,
days AS (
    SELECT local_date, count(paid_amount) AS rides, coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_total,
        count(temperature) AS observations, avg(temperature) AS mean_temperature,
        avg((precipitation > 0)::INT) AS wet_share
    FROM (
        SELECT pickup_time::DATE AS local_date, paid_amount FROM rides
        UNION ALL BY NAME SELECT DISTINCT local_time::DATE AS local_date, * FROM weather
    )
    GROUP BY ALL
)
SELECT *, (sum(rides) OVER (ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS rides_7d,
    coalesce((SELECT rides FROM days AS earlier WHERE earlier.local_date = days.local_date - 7), 0) AS rides_week_before
FROM days
