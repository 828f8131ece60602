WITH $trips
SELECT pickup_time, pickup_location_id, drop_off_location_id, paid_amount,
    origin.borough AS pickup_borough, origin.zone_name AS pickup_zone, origin.service_zone AS pickup_service_zone,
    goal.borough AS drop_off_borough, goal.zone_name AS drop_off_zone, goal.service_zone AS drop_off_service_zone
FROM rides
    LEFT JOIN zone_lookup AS origin ON origin.location_id = pickup_location_id
    LEFT JOIN zone_lookup AS goal ON goal.location_id = drop_off_location_id
