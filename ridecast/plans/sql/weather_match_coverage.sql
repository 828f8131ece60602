WITH $matched
SELECT local_pickup::DATE AS pickup_date, count(*) AS rides, count(*) - count(gap) AS unmatched,
    count(*) FILTER (time_column < pickup_timestamp) AS matched_earlier,
    count(*) FILTER (time_column = pickup_timestamp) AS matched_exactly,
    count(*) FILTER (time_column > pickup_timestamp) AS matched_later,
    avg(gap // 1000000) AS mean_gap_seconds, max(gap // 1000000) AS max_gap_seconds
FROM numbered_rides LEFT JOIN (SELECT ride_no, time_column, gap FROM matched) USING (ride_no)
WHERE file_month IS NOT NULL
GROUP BY ALL
