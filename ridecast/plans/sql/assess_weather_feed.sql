WITH $responses,
cells AS (
    SELECT station_code, record, count(*) OVER (PARTITION BY station_code) AS records,
        unnest(list_distinct(json_keys(record))) AS field_name
    FROM records
    WHERE station_code IS NOT NULL
)
SELECT station_code, field_name, records, count(record ->> field_name) AS present, present = records AS kept,
    field_name IN (
        'valid_time_gmt', 'temp', 'dewPt', 'rh', 'pressure', 'wspd', 'precip_hrly', 'feels_like', 'wx_phrase'
    ) AS wanted
FROM cells
GROUP BY station_code, field_name, records
