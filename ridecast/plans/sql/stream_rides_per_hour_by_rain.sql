WITH $matched
SELECT local_pickup::DATE AS pickup_date, rain, $rate FROM matched GROUP BY ALL
