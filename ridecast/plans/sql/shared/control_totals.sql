-- Expects stored_instants, stored_weather, stored_rides and stored_zones.
entries AS (
    SELECT local_time, 1 AS instant FROM stored_instants
    UNION ALL BY NAME SELECT local_time, 1 AS observation FROM stored_weather
    UNION ALL BY NAME SELECT local_pickup AS local_time, 1 AS match FROM stored_rides SEMI JOIN stored_weather
        ON station_code = 'CITY'
        AND time_column BETWEEN pickup_timestamp - INTERVAL 1 HOUR AND pickup_timestamp + INTERVAL 1 HOUR
    UNION ALL BY NAME SELECT local_pickup AS local_time, paid_amount,
        pickup_location_id IN (SELECT location_id FROM stored_zones)
            AND drop_off_location_id IN (SELECT location_id FROM stored_zones) AS is_zoned
    FROM stored_rides
), control_totals AS (
    SELECT local_time::DATE AS local_date, count(instant) AS instants, count(paid_amount) AS rides,
        coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_total, count(*) FILTER (is_zoned) AS zoned_rides,
        count(match) AS matched_rides, count(observation) AS observations
    FROM entries
    GROUP BY ALL
)
