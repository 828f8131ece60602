WITH $matched
SELECT rain,
    (row_number() OVER (PARTITION BY rain ORDER BY count(*) DESC, pickup_location_id, drop_off_location_id))::INT
        AS ranking,
    pickup_location_id, drop_off_location_id, count(*) AS rides,
    count(*) / sum(count(*)) OVER (PARTITION BY rain) AS share
FROM (SELECT rain, pickup_location_id, drop_off_location_id FROM matched)
GROUP BY rain, pickup_location_id, drop_off_location_id
QUALIFY ranking <= 20
