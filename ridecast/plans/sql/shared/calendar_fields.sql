hour(local_time)::INT AS hour, day(local_time)::INT AS day, week(local_time)::INT AS week,
month(local_time)::INT AS month, year(local_time)::INT AS year, dayofweek(local_time)::INT AS weekday
