$trips,
$weather,
numbered_rides AS MATERIALIZED (SELECT row_number() OVER () AS ride_no, * FROM all_rides),
all_candidates AS (
    SELECT *, precipitation > 0 AS rain, abs(epoch_us(time_column) - epoch_us(pickup_timestamp)) AS gap,
        row_number() OVER (PARTITION BY ride_no ORDER BY gap, $observation_columns) AS ranking
    FROM numbered_rides JOIN weather
        ON time_column BETWEEN pickup_timestamp - INTERVAL 1 HOUR AND pickup_timestamp + INTERVAL 1 HOUR
),
matched AS (SELECT * FROM all_candidates WHERE ranking = 1 AND file_month IS NOT NULL)
