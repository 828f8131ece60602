WITH $responses
SELECT station_code, request_date, strftime(request_date, '%Y%m%d') AS date_key,
    (request_date - DATE '2020-11-01' + 1)::INT AS day_no, $weather_fields
FROM (SELECT * REPLACE (nullif(wx_phrase, '') AS wx_phrase) FROM fields)
WHERE is_last AND station_code IS NOT NULL AND request_date BETWEEN DATE '2020-11-01' AND DATE '2021-04-30'
