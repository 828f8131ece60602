WITH $matched
SELECT local_pickup::DATE AS pickup_date, count(DISTINCT ride_no) AS rides,
    count(DISTINCT ride_no) FILTER (wet IS NOT NULL) AS rides_with_report,
    count(DISTINCT ride_no) FILTER (wet) AS rides_with_rain, count(wet) AS reports_covered
FROM numbered_rides LEFT JOIN reports ON time_column BETWEEN pickup_timestamp AND dropoff_timestamp
WHERE file_month IS NOT NULL
GROUP BY ALL
