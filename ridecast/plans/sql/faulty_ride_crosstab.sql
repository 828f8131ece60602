WITH $trips,
states AS (
    SELECT coalesce(['negative', 'zero', 'positive'][sign(passenger_count) + 2], 'missing') AS passengers,
        coalesce(['negative', 'zero', 'positive'][sign(trip_distance) + 2], 'missing') AS distance, fare_amount
    FROM trips
)
SELECT coalesce(passengers, 'all') AS passenger_state, coalesce(distance, 'all') AS distance_state, count(*) AS trips,
    count(*) / (SELECT count(*) FROM states) AS share, avg(fare_amount) AS mean_fare
FROM states
GROUP BY CUBE (passengers, distance)
HAVING count(*) > 0
