WITH $matched
SELECT pickup_timestamp, pickup_location_id, paid_amount, time_column, temperature, precipitation,
    gap // 1000000 AS gap_seconds, ranking::INT AS ranking
FROM all_candidates
WHERE file_month IS NOT NULL
