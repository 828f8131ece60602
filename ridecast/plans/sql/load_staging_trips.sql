WITH $landed
SELECT object_key, field[1]::SMALLINT AS vendorid,
    field[2]::TIMESTAMP AS tpep_pickup_datetime, field[3]::TIMESTAMP AS tpep_dropoff_datetime,
    field[4]::DOUBLE AS passenger_count, field[5]::DOUBLE AS trip_distance, field[6]::DOUBLE AS ratecodeid,
    field[7] AS store_and_fwd_flag, field[8]::SMALLINT AS pulocationid, field[9]::SMALLINT AS dolocationid,
    field[10]::SMALLINT AS payment_type, field[11]::DECIMAL(12, 2) AS fare_amount, field[12]::DECIMAL(12, 2) AS extra,
    field[13]::DECIMAL(12, 2) AS mta_tax, field[14]::DECIMAL(12, 2) AS tip_amount,
    field[15]::DECIMAL(12, 2) AS tolls_amount, field[16]::DECIMAL(12, 2) AS improvement_surcharge,
    field[17]::DECIMAL(12, 2) AS total_amount, field[18]::DECIMAL(12, 2) AS congestion_surcharge,
    field[19]::DECIMAL(12, 2) AS airport_fee
FROM landed
WHERE target = 'staging_taxi' AND line_no > 1 AND well_formed
