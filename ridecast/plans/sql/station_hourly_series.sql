WITH $weather,
grid AS (
    SELECT station_code, to_timestamp(3600 * unnest(generate_series(
        ceil(epoch(min(time_column)) / 3600)::BIGINT, floor(epoch(max(time_column)) / 3600)::BIGINT))) AS grid_time
    FROM all_weather
    GROUP BY station_code
)
SELECT grid.station_code, grid_time, time_column, temperature, precipitation
FROM grid LEFT JOIN all_weather ON all_weather.station_code = grid.station_code
    AND epoch_us(time_column) BETWEEN epoch_us(grid_time) - 3600000000 AND epoch_us(grid_time) + 3600000000
QUALIFY row_number() OVER (
    PARTITION BY grid.station_code, grid_time
    ORDER BY abs(epoch_us(time_column) - epoch_us(grid_time)), $observation_columns
) = 1
