WITH $matched
SELECT (floor(temperature / 5) * 5)::INT AS temperature_from,
    CASE WHEN precipitation <= 0 THEN 'none' WHEN precipitation <= 2.5 THEN 'light' ELSE 'heavy' END AS intensity, $rate
FROM matched
GROUP BY ALL
