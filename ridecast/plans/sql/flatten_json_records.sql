WITH $responses
SELECT response_id, station_code, record_no::INT AS record_no, to_timestamp(valid_time_gmt) AS time_column,
    temp_c AS temperature, dewpt AS dewpoint_temperature, rh AS relative_humidity, pressure, wspd AS windspeed,
    precip_hrly AS precipitation, feels_like, wx_phrase AS classification
FROM fields
WHERE station_code IS NOT NULL
