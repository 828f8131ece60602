WITH $matched
SELECT rain, year(local_hour)::INT AS year, month(local_hour)::INT AS month, day(local_hour)::INT AS day,
    hour(local_hour)::INT AS hour, count(*) AS rides
FROM matched
GROUP BY ALL
