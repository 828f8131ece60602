WITH $trips
SELECT file_month, count(*) AS trips,
    count(*) FILTER (pickup_timestamp IS NULL OR dropoff_timestamp IS NULL) AS null_times,
    count(*) FILTER (date_trunc('month', tpep_pickup_datetime) < date_trunc('month', file_month)) AS before_month,
    count(*) FILTER (date_trunc('month', tpep_pickup_datetime) > date_trunc('month', file_month)) AS after_month,
    count(*) FILTER (timezone('America/New_York', pickup_timestamp) != tpep_pickup_datetime) AS skipped_clock,
    count(*) FILTER (timezone('America/New_York', pickup_timestamp + INTERVAL 1 HOUR) = tpep_pickup_datetime)
        AS ambiguous_clock,
    count(*) FILTER (dropoff_timestamp < pickup_timestamp) AS ends_before_start,
    count(*) FILTER (dropoff_timestamp > pickup_timestamp + INTERVAL 86400 SECOND) AS over_a_day
FROM trips
GROUP BY ALL
