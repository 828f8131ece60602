WITH $trips
SELECT strftime(file_month, '%Y-%m') AS month_label, $trip_columns
FROM (SELECT * REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag) FROM trips)
