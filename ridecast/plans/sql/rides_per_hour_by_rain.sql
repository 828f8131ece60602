WITH $matched
SELECT rain, $rate FROM matched GROUP BY ALL
