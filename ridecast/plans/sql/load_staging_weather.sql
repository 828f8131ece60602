WITH $landed
SELECT object_key, field[1]::BIGINT AS valid_time_gmt, field[2]::SMALLINT AS temp_c, field[3]::SMALLINT AS dewpt,
    field[4]::SMALLINT AS rh, field[5]::DOUBLE AS pressure, field[6]::SMALLINT AS wspd,
    field[7]::DOUBLE AS precip_hrly, field[8]::SMALLINT AS feels_like, field[9] AS wx_phrase
FROM landed
WHERE target = 'staging_weather' AND line_no > 1 AND well_formed
