SELECT location_id, nullif(borough, '') AS borough, nullif(zone_name, '') AS zone,
    nullif(service_zone, '') AS service_zone
FROM zone_lookup
