WITH $trips,
arrivals AS (
    SELECT drop_off_location_id AS zone_id, dropoff_timestamp AS arrival
    FROM rides
    WHERE pickup_location_id != drop_off_location_id
), nearest AS (
    SELECT pickup_timestamp, pickup_location_id,
        first(arrival ORDER BY abs(epoch_us(arrival) - epoch_us(pickup_timestamp)), arrival) AS arrival_timestamp
    FROM (SELECT DISTINCT pickup_timestamp, pickup_location_id FROM rides) JOIN (SELECT DISTINCT * FROM arrivals)
        ON zone_id = pickup_location_id
        AND abs(epoch_us(arrival) - epoch_us(pickup_timestamp)) <= 3600000000
    GROUP BY ALL
)
SELECT pickup_timestamp, pickup_location_id, arrival_timestamp,
    (epoch_us(arrival_timestamp) - epoch_us(pickup_timestamp)) // 1000000 AS offset_seconds
FROM rides LEFT JOIN nearest USING (pickup_timestamp, pickup_location_id)
