-- The deliveries that pass their check, and the rides that are left once all have been applied.
accepted AS (
    SELECT service_date, delivered_at FROM deliveries GROUP BY ALL HAVING count(*) FILTER (trip_distance < 0) = 0
), stored_rides AS (
    FROM all_rides
    WHERE service_date IS NULL
        OR delivered_at = (SELECT max(delivered_at) FROM accepted WHERE accepted.service_date = all_rides.service_date)
)
