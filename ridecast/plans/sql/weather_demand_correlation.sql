WITH $matched,
points AS (
    SELECT count(*) AS rides, unnest(range(1, 8)) AS place,
        unnest([avg(temperature), avg(dewpoint_temperature), avg(relative_humidity), avg(pressure), avg(windspeed),
            avg(precipitation), avg(feels_like)]) AS mean
    FROM matched
    GROUP BY local_hour
), fits AS (
    SELECT place, corr(rides, mean) AS correlation, regr_slope(rides, mean) AS slope
    FROM points
    GROUP BY place
    HAVING min(rides) < max(rides) AND max(mean) - min(mean) > 1e-9
), measures AS (
    SELECT unnest(range(1, 8)) AS place,
        unnest(['temp_c', 'dewpt', 'rh', 'pressure', 'wspd', 'precip_hrly', 'feels_like']) AS measure
)
SELECT measure, (SELECT count(DISTINCT local_hour) FROM matched) AS hours, correlation, slope
FROM measures LEFT JOIN fits USING (place)
