WITH $matched
SELECT rain, isodow(local_hour) <= 5 AND hour(local_hour) IN (7, 8, 9, 16, 17, 18) AS rush, $rate
FROM matched
GROUP BY ALL
