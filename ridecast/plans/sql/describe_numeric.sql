WITH $weather
SELECT station_code, column_name, count(*) AS row_count, count(value) AS present, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM observations
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (temp_c, dewpt, rh, pressure, wspd, precip_hrly, feels_like))
GROUP BY ALL
