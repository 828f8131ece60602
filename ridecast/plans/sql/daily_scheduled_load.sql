WITH $trips,
$weather,
$instants,
$delivered_rides,
delivered_instants AS (
    SELECT unnest([pickup_timestamp, dropoff_timestamp]) AS instant
    FROM deliveries SEMI JOIN accepted USING (service_date, delivered_at)
), stored_instants AS (
    FROM instants
    UNION SELECT instant, timezone('America/New_York', instant) FROM delivered_instants WHERE instant IS NOT NULL
), stored_zones AS (
    SELECT location_id FROM zone_releases WHERE release_date = (SELECT max(release_date) FROM zone_releases)
    UNION ALL SELECT location_id FROM zone_lookup WHERE NOT EXISTS (FROM zone_releases)
),
stored_weather AS (FROM weather),
$control_totals
SELECT local_date, instants, observations, rides, zoned_rides, matched_rides, paid_total FROM control_totals
