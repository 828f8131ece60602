WITH $matched
SELECT $ride_columns, $observation_columns, ranking::INT AS ranking FROM matched
