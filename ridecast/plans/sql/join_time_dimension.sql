WITH $matched
SELECT year(local_hour)::INT AS year, month(local_hour)::INT AS month, rain, $rate FROM matched GROUP BY ALL
