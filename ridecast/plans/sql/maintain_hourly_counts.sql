WITH $trips
SELECT date_trunc('hour', pickup_time) AS pickup_hour, pickup_location_id, count(*) AS rides,
    sum(paid_amount)::DECIMAL(22, 2) AS paid_total
FROM all_rides
WHERE service_date IS NULL
    OR delivered_at = (SELECT max(delivered_at) FROM deliveries WHERE deliveries.service_date = all_rides.service_date)
GROUP BY ALL
