WITH $matched
SELECT service_date, pickup_timestamp, pickup_location_id, paid_amount, time_column, precipitation,
    local_time::DATE > service_date AS late_weather
FROM all_candidates
    JOIN (SELECT service_date, max(delivered_at) AS delivered_at FROM deliveries GROUP BY ALL)
    USING (service_date, delivered_at)
WHERE ranking = 1
