WITH $weather,
steps AS (
    SELECT station_code, valid_time_gmt AS time,
        lag(valid_time_gmt) OVER (PARTITION BY station_code ORDER BY valid_time_gmt) AS previous
    FROM observations
)
SELECT station_code, to_timestamp(previous) AS gap_start, to_timestamp(time) AS gap_end, time - previous AS gap_seconds,
    greatest(time - previous - 7200, 0) AS uncovered_seconds
FROM steps
WHERE time - previous > 3600
