WITH RECURSIVE distances AS (
    SELECT pulocationid AS zone_id, trip_distance AS miles
    FROM trip_records
    WHERE pulocationid IS NOT NULL AND isfinite(trip_distance)
), states AS (
    SELECT zone_id, 0 AS step, count(*) AS kept, min(miles) AS low, avg(miles) AS mean, max(miles) AS high,
        stddev_samp(miles) AS deviation
    FROM distances
    GROUP BY zone_id
    UNION ALL
    SELECT zone_id, step + 1, count(*), min(miles), avg(miles), max(miles), stddev_samp(miles)
    FROM states JOIN distances USING (zone_id)
    WHERE miles BETWEEN low AND high AND abs(miles - mean) <= 4 * deviation
    GROUP BY zone_id, step, kept
    HAVING count(*) < kept
)
SELECT zone_id AS pickup_location_id, max(kept) AS trips, max(kept) - min(kept) AS removed, max(step) AS rounds,
    max(low) AS min_distance, arg_max(mean, step) AS mean_distance, min(high) AS max_distance
FROM states
GROUP BY ALL
