count(*) AS rides, count(DISTINCT local_hour) AS hours, count(*) // count(DISTINCT local_hour) AS rides_per_hour
