WITH $matched,
timed AS (
    SELECT *, nullif(greatest(epoch_us(dropoff_timestamp) - epoch_us(pickup_timestamp), 0), 0) / 1e6 AS seconds
    FROM matched
)
SELECT rain, count(*) AS rides, avg(fare_amount) AS mean_fare, avg(paid_amount) AS mean_paid,
    median(trip_distance) AS median_distance, count(seconds) AS timed_rides, median(seconds) AS median_seconds,
    median(trip_distance / (seconds / 3600)) AS median_mph
FROM timed
GROUP BY ALL
