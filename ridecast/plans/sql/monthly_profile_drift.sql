WITH $trips,
cells AS (
    FROM (SELECT file_month, COLUMNS('passenger_count|trip_distance|fare_amount|total_amount')::DOUBLE FROM trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (passenger_count, trip_distance, fare_amount, total_amount))
), months AS (
    SELECT file_month AS month, lag(file_month) OVER (ORDER BY file_month) AS previous_month FROM trips GROUP BY 1
), shares AS (
    SELECT *, file_month = month AS is_new,
        count(value) FILTER (is_new) OVER rising / nullif(count(value) FILTER (is_new) OVER pair, 0)
        - count(value) FILTER (NOT is_new) OVER rising / nullif(count(value) FILTER (NOT is_new) OVER pair, 0) AS gap
    FROM months JOIN cells ON file_month IN (month, previous_month)
    WHERE previous_month IS NOT NULL
    WINDOW pair AS (PARTITION BY month, column_name), rising AS (PARTITION BY month, column_name ORDER BY value)
)
SELECT month AS file_month, column_name, previous_month, avg((value IS NULL)::INT) FILTER (is_new) AS missing_share,
    avg((value IS NULL)::INT) FILTER (NOT is_new) AS previous_missing_share, max(abs(gap)) AS distribution_gap
FROM shares
GROUP BY ALL
