-- Monthly and daily trips with NaN as null and both times as instants.
-- DuckDB takes the later instant of an ambiguous time, so the hour before is tried too.
-- NaN is found by its text, because DuckDB may conclude from Parquet statistics that isnan is never true.
zoned_trips AS (
    SELECT * REPLACE (
            if(passenger_count::VARCHAR LIKE '%nan', NULL, passenger_count) AS passenger_count,
            if(trip_distance::VARCHAR LIKE '%nan', NULL, trip_distance) AS trip_distance,
            if(ratecodeid::VARCHAR LIKE '%nan', NULL, ratecodeid) AS ratecodeid
        ),
        timezone('America/New_York', tpep_pickup_datetime) AS later_pickup,
        timezone('America/New_York', tpep_dropoff_datetime) AS later_dropoff
    FROM (SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM trip_deliveries)
), all_trips AS (
    SELECT * EXCLUDE (later_pickup, later_dropoff),
        CASE WHEN timezone('America/New_York', later_pickup - INTERVAL 1 HOUR) = tpep_pickup_datetime
            THEN later_pickup - INTERVAL 1 HOUR ELSE later_pickup END AS pickup_timestamp,
        CASE WHEN timezone('America/New_York', later_dropoff - INTERVAL 1 HOUR) = tpep_dropoff_datetime
            THEN later_dropoff - INTERVAL 1 HOUR ELSE later_dropoff END AS dropoff_timestamp,
        tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL
            OR pulocationid IS NULL OR dolocationid IS NULL AS lacks_required,
        coalesce(fare_amount < 0 OR total_amount < 0, false) AS is_negative
    FROM zoned_trips
), all_rides AS (
    SELECT pickup_timestamp, dropoff_timestamp, try_cast(trunc(passenger_count) AS SMALLINT) AS passenger_count,
        trip_distance, pulocationid AS pickup_location_id, dolocationid AS drop_off_location_id, fare_amount,
        total_amount AS paid_amount, tpep_pickup_datetime AS pickup_time,
        timezone('America/New_York', pickup_timestamp) AS local_pickup, date_trunc('hour', local_pickup) AS local_hour,
        file_month, service_date, delivered_at
    FROM all_trips
    WHERE fare_amount >= 0 AND total_amount >= 0 AND NOT lacks_required
),
trips AS (SELECT * FROM all_trips WHERE file_month IS NOT NULL),
deliveries AS (SELECT * FROM all_trips WHERE service_date IS NOT NULL),
rides AS (SELECT * FROM all_rides WHERE file_month IS NOT NULL)
