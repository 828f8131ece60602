WITH $trips,
cohorts AS (
    SELECT unnest(if(is_negative, ['all', 'negative'], ['all'])) AS cohort, 1 AS counted, $trip_columns FROM trips
    UNION ALL BY NAME SELECT unnest(['all', 'negative']) AS cohort
), cells AS (
    SELECT *, CASE WHEN column_name NOT LIKE 'tpep%' AND column_name NOT LIKE '%flag' THEN text::DOUBLE END AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cohorts) UNPIVOT INCLUDE NULLS (text FOR column_name IN ($trip_columns))
)
SELECT cohort, column_name, count(counted) AS cohort_rows, count(text) AS present, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM cells
GROUP BY ALL
