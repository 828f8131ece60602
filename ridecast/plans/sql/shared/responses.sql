-- The usable responses of all stations, their records, and the nine fields of each record.
usable AS (
    SELECT *, row_number() OVER (
            PARTITION BY station_code, request_date ORDER BY fetched_at DESC, response_id DESC
        ) = 1 AS is_last
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '/observations') END AS list
        FROM (SELECT * FROM station_responses UNION ALL BY NAME SELECT * FROM weather_responses)
    )
    WHERE json_type(list) = 'ARRAY'
), records AS (
    SELECT * EXCLUDE (payload, list), unnest(list::JSON[]) AS record, generate_subscripts(list::JSON[], 1) AS record_no
    FROM usable
), numbers AS (
    SELECT *,
        [CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END
            FOR value IN json_extract(
                record,
                ['/valid_time_gmt', '/temp', '/dewPt', '/rh', '/pressure', '/wspd', '/precip_hrly', '/feels_like']
            )] AS number,
        [CASE WHEN value = floor(value) THEN value END FOR value IN number] AS whole
    FROM records
), fields AS (
    SELECT *, try_cast(whole[1] AS BIGINT) AS valid_time_gmt, try_cast(whole[2] AS SMALLINT) AS temp_c,
        try_cast(whole[3] AS SMALLINT) AS dewpt, try_cast(whole[4] AS SMALLINT) AS rh, number[5] AS pressure,
        try_cast(whole[6] AS SMALLINT) AS wspd, number[7] AS precip_hrly, try_cast(whole[8] AS SMALLINT) AS feels_like,
        CASE WHEN json_type(record, '/wx_phrase') = 'VARCHAR' THEN record ->> 'wx_phrase' END AS wx_phrase
    FROM numbers
)
