WITH $matched,
shifted AS (SELECT * REPLACE (timezone('UTC', local_time) AS time_column) FROM weather),
mismatched AS (
    SELECT precipitation > 0 AS rain, date_trunc('hour', timezone('UTC', pickup_timestamp)) AS local_hour
    FROM numbered_rides JOIN shifted
        ON time_column BETWEEN pickup_timestamp - INTERVAL 1 HOUR AND pickup_timestamp + INTERVAL 1 HOUR
    WHERE file_month IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ride_no ORDER BY abs(epoch_us(time_column) - epoch_us(pickup_timestamp)), $observation_columns
    ) = 1
)
SELECT 'instant' AS clock_mode, rain, $rate FROM matched GROUP BY rain
UNION ALL
SELECT 'as_written', rain, $rate FROM mismatched GROUP BY rain
