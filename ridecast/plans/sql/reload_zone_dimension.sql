WITH states AS (
    SELECT dense_rank() OVER (ORDER BY release_date) AS step, * FROM zone_releases
    UNION ALL BY NAME SELECT 0 AS step, * FROM zone_lookup
), changes AS (
    SELECT coalesce(later.step, earlier.step + 1) AS step, if(later.step IS NULL, earlier, later) AS shown,
        CASE WHEN earlier.step IS NULL THEN 'added' WHEN later.step IS NULL THEN 'removed'
            WHEN earlier.borough IS DISTINCT FROM later.borough OR earlier.zone_name IS DISTINCT FROM later.zone_name
                OR earlier.service_zone IS DISTINCT FROM later.service_zone THEN 'changed' END AS change_type
    FROM states AS earlier FULL JOIN states AS later
        ON later.step = earlier.step + 1 AND later.location_id = earlier.location_id
)
SELECT release_date, shown.location_id, change_type, shown.borough, shown.zone_name AS zone, shown.service_zone,
    (SELECT count(*) FROM trip_records WHERE shown.location_id IN (pulocationid, dolocationid)) AS trips
FROM changes JOIN (SELECT DISTINCT step, release_date FROM states WHERE step > 0) USING (step)
WHERE change_type IS NOT NULL
