WITH $matched
SELECT file_month,
    CASE WHEN is_negative THEN 'negative_amount'
        WHEN fare_amount IS NULL OR total_amount IS NULL THEN 'null_amount'
        WHEN lacks_required THEN 'missing_required'
        WHEN pickup_timestamp IN (SELECT pickup_timestamp FROM matched) THEN 'matched'
        ELSE 'no_weather' END AS outcome,
    count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS paid_total
FROM trips
GROUP BY 1, 2
