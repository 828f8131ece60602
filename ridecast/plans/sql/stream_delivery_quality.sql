WITH $trips
SELECT service_date, delivered_at, count(*) AS trips, count(*) FILTER (trip_distance < 0) AS negative_distances,
    count(*) FILTER (is_negative) AS negative_amounts, count(*) - count(passenger_count) AS missing_passengers,
    count(*) FILTER (lacks_required) AS missing_required,
    CASE WHEN negative_distances > 0 THEN 'fail' WHEN negative_amounts * 100 >= count(*) THEN 'warn' ELSE 'pass' END
        AS verdict
FROM deliveries
GROUP BY service_date, delivered_at
