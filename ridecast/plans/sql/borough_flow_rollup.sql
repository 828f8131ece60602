WITH $trips,
flows AS (
    SELECT coalesce(origin.borough, 'Unknown') AS pickup_borough, coalesce(goal.borough, 'Unknown') AS drop_off_borough,
        paid_amount, trip_distance
    FROM rides
        LEFT JOIN zone_lookup AS origin ON origin.location_id = pickup_location_id
        LEFT JOIN zone_lookup AS goal ON goal.location_id = drop_off_location_id
)
SELECT CASE WHEN pickup_borough IS NULL THEN 'all' WHEN drop_off_borough IS NULL THEN 'origin' ELSE 'pair' END AS grain,
    pickup_borough, drop_off_borough, count(*) AS rides, sum(paid_amount)::DECIMAL(22, 2) AS paid_total,
    avg(trip_distance) AS mean_distance
FROM flows
GROUP BY ROLLUP (pickup_borough, drop_off_borough)
HAVING count(*) > 0
