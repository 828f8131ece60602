WITH $trips
SELECT $trip_columns, count(*) AS copies, min(file_month) AS first_month, max(file_month) AS last_month
FROM trips
GROUP BY ALL
HAVING count(*) > 1
