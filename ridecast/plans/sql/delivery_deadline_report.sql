WITH days AS (
    SELECT unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE AS service_date
    FROM trip_deliveries
), marked AS (
    SELECT *, delivered_at = max(delivered_at) OVER (PARTITION BY service_date) AS is_final FROM trip_deliveries
), totals AS (
    SELECT service_date, count(DISTINCT delivered_at) AS deliveries, min(delivered_at) AS first_delivered_at,
        epoch_us(first_delivered_at) - epoch_us(timezone('America/New_York', service_date + INTERVAL 31 HOUR)) AS delay,
        count(*) FILTER (is_final) AS final_rows,
        count(*) FILTER (is_final AND tpep_pickup_datetime::DATE < service_date) AS late_rows
    FROM days LEFT JOIN marked USING (service_date)
    GROUP BY service_date
)
SELECT service_date, deliveries, first_delivered_at, coalesce(delay <= 0, false) AS on_time,
    if(delay <= 0, 0, delay // 1000000) AS seconds_late, final_rows, late_rows
FROM totals
