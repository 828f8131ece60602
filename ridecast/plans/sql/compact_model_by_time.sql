WITH $trips,
$weather,
$delivered_rides,
matched AS (
    SELECT local_pickup::DATE AS pickup_date, count(*) AS matched
    FROM stored_rides SEMI JOIN weather
        ON time_column BETWEEN pickup_timestamp - INTERVAL 1 HOUR AND pickup_timestamp + INTERVAL 1 HOUR
    GROUP BY ALL
), dates AS (
    SELECT local_pickup::DATE AS pickup_date, count(DISTINCT file_month) + count(DISTINCT service_date) AS loads,
        count(*) AS rides, sum(paid_amount)::DECIMAL(22, 2) AS paid_total,
        min(pickup_timestamp) AS first_pickup, max(pickup_timestamp) AS last_pickup
    FROM stored_rides
    GROUP BY ALL
)
SELECT dates.*, coalesce(matched, 0) AS matched_rides FROM dates LEFT JOIN matched USING (pickup_date)
