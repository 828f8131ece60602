WITH $matched,
period AS (
    SELECT epoch(timezone('America/New_York', date_trunc('month', min(file_month))::TIMESTAMP)) AS opens,
        epoch(timezone('America/New_York', (last_day(max(file_month)) + 1)::TIMESTAMP)) AS closes
    FROM trips
), chosen AS (
    SELECT epoch(time_column) AS second, precipitation > 0 AS rain
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY time_column ORDER BY $observation_columns) = 1
), stretches AS (
    SELECT rain,
        greatest(opens, second - 3600, floor((second + lag(second) OVER (ORDER BY second)) / 2) + 1) AS first_second,
        least(closes - 1, second + 3600, floor((second + lead(second) OVER (ORDER BY second)) / 2)) AS last_second
    FROM chosen JOIN period ON opens IS NOT NULL
), counts AS (
    SELECT rain, count(*) AS counted
    FROM matched JOIN period ON epoch(pickup_timestamp) >= opens AND epoch(pickup_timestamp) < closes
    GROUP BY ALL
)
SELECT rain, sum(last_second - first_second + 1)::BIGINT AS exposure_seconds, coalesce(max(counted), 0) AS rides,
    3600 * rides / exposure_seconds AS rides_per_hour
FROM stretches LEFT JOIN counts USING (rain)
WHERE first_second <= last_second
GROUP BY rain
