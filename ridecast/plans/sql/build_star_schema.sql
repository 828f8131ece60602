WITH $trips,
$weather,
$instants,
stored_instants AS (FROM instants),
stored_weather AS (FROM weather),
stored_rides AS (FROM rides),
stored_zones AS (FROM zone_lookup),
$control_totals
SELECT * FROM control_totals
