WITH $matched
SELECT dayofweek(local_hour)::INT AS weekday, hour(local_hour)::INT AS hour,
    count(*) FILTER (rain) AS wet_rides, count(DISTINCT local_hour) FILTER (rain) AS wet_hours,
    count(*) FILTER (NOT rain) AS dry_rides, count(DISTINCT local_hour) FILTER (NOT rain) AS dry_hours,
    CASE WHEN wet_rides > 0 AND dry_rides > 0 THEN (wet_rides / wet_hours) / (dry_rides / dry_hours) END AS ratio
FROM matched
GROUP BY 1, 2
