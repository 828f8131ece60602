WITH $matched,
rates AS (
    SELECT pickup_location_id, borough, zone_name AS zone,
        count(*) FILTER (rain) AS wet_rides, count(*) FILTER (NOT rain) AS dry_rides,
        wet_rides / (SELECT nullif(count(DISTINCT local_hour), 0) FROM matched WHERE rain) AS wet_rate,
        dry_rides / (SELECT nullif(count(DISTINCT local_hour), 0) FROM matched WHERE NOT rain) AS dry_rate
    FROM matched LEFT JOIN zone_lookup ON location_id = pickup_location_id
    GROUP BY pickup_location_id, borough, zone_name
)
SELECT *, wet_rate / nullif(dry_rate, 0) AS ratio FROM rates
