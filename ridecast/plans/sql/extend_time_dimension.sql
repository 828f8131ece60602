WITH $trips,
$instants,
delivered AS (
    SELECT time_column, timezone('America/New_York', time_column) AS local_time, min(delivered_at) AS added_at
    FROM (SELECT unnest([pickup_timestamp, dropoff_timestamp]) AS time_column, delivered_at FROM deliveries)
    WHERE time_column IS NOT NULL
    GROUP BY ALL
)
SELECT time_column, $calendar_fields, added_at FROM delivered ANTI JOIN instants USING (time_column)
