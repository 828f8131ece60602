WITH $trips
SELECT coalesce(month, 'all') AS period, count(*) AS trips, count(*) FILTER (is_negative) AS negative_trips,
    negative_trips / nullif(count(*), 0) AS share, share < 0.01 AS may_drop
FROM (SELECT strftime(file_month, '%Y-%m') AS month, is_negative FROM trips)
GROUP BY ROLLUP (month)
