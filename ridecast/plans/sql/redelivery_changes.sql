WITH $trips,
arrivals AS (
    SELECT service_date, delivered_at, count(*) AS trips, coalesce(sum(total_amount), 0) AS paid,
        lag(delivered_at) OVER days AS previous_delivered_at, lag(trips) OVER days AS previous_trips,
        lag(paid) OVER days AS previous_paid
    FROM deliveries
    GROUP BY service_date, delivered_at
    WINDOW days AS (PARTITION BY service_date ORDER BY delivered_at)
), copies AS (
    SELECT service_date, delivered_at, ($trip_columns) AS trip, count(*) AS copies FROM deliveries GROUP BY ALL
), kept AS (
    SELECT service_date, later.delivered_at, earlier.delivered_at AS previous_delivered_at,
        sum(least(earlier.copies, later.copies))::BIGINT AS shared
    FROM copies AS earlier JOIN copies AS later USING (service_date, trip)
    GROUP BY ALL
)
SELECT service_date, delivered_at, previous_delivered_at, coalesce(shared, 0) AS rows_kept,
    trips - rows_kept AS rows_added, previous_trips - rows_kept AS rows_removed,
    (paid - previous_paid)::DECIMAL(22, 2) AS paid_change, rows_added + rows_removed = 0 AS is_replay
FROM arrivals LEFT JOIN kept USING (service_date, delivered_at, previous_delivered_at)
WHERE previous_delivered_at IS NOT NULL
