WITH $trips,
$responses,
filed AS (SELECT *, strftime(file_month, '%Y-%m') AS period FROM trips),
filed_rides AS (SELECT *, strftime(file_month, '%Y-%m') AS period FROM rides),
staged AS (
    SELECT * REPLACE (nullif(wx_phrase, '') AS wx_phrase), strftime(request_date, '%Y-%m') AS period
    FROM fields
    WHERE is_last AND station_code IS NULL
),
facts AS (SELECT period, to_timestamp(valid_time_gmt) AS time_column FROM staged WHERE $has_weather_fields),
entries AS (
    SELECT period, file_month, trip_distance FROM filed
    UNION ALL BY NAME SELECT period, unnest([pickup_timestamp, dropoff_timestamp]) AS instant FROM filed
    UNION ALL BY NAME SELECT period, 1 AS record, temp_c, to_timestamp(valid_time_gmt) AS instant FROM staged
    UNION ALL BY NAME SELECT period, 1 AS ride FROM filed_rides
    UNION ALL BY NAME SELECT period, 1 AS fact FROM facts
    UNION ALL BY NAME SELECT period, 1 AS match FROM filed_rides SEMI JOIN facts ON facts.period = filed_rides.period
        AND time_column BETWEEN pickup_timestamp - INTERVAL 1 HOUR AND pickup_timestamp + INTERVAL 1 HOUR
)
SELECT period, count(file_month) AS staged_trips, count(record) AS staged_observations,
    CASE WHEN bool_or(temp_c NOT BETWEEN -100 AND 100) THEN 1 WHEN bool_or(trip_distance < 0) THEN 2
        WHEN count(record) < 24 * day(last_day(max(file_month))) THEN 3 END AS failed_check,
    if(failed_check IS NULL, count(ride), 0) AS rides, if(failed_check IS NULL, count(fact), 0) AS observations,
    if(failed_check IS NULL, count(match), 0) AS matched_rides,
    if(failed_check IS NULL, count(DISTINCT instant), 0) AS instants
FROM entries
GROUP BY period
HAVING staged_trips > 0
