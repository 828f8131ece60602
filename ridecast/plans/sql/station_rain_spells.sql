WITH $weather,
station_reports AS (
    SELECT station_code, valid_time_gmt AS time, max(precip_hrly) AS amount,
        coalesce(lag(amount) OVER series > 0 AND time - lag(time) OVER series <= 3600, false) AS continues
    FROM observations
    WHERE valid_time_gmt IS NOT NULL AND precip_hrly IS NOT NULL
    GROUP BY station_code, valid_time_gmt
    WINDOW series AS (PARTITION BY station_code ORDER BY valid_time_gmt)
), spells AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY station_code ORDER BY time) AS spell
    FROM station_reports
    WHERE amount > 0
)
SELECT station_code, to_timestamp(min(time)) AS spell_start, to_timestamp(max(time)) AS spell_end, count(*) AS reports,
    max(amount) AS peak_precipitation
FROM spells
GROUP BY station_code, spell
