-- Each landed line split into fields, with its target and whether it is well formed.
split_lines AS (
    SELECT *,
        CASE WHEN starts_with(object_key, 'raw/taxi/New_York/yellow_trip') THEN 'staging_taxi'
            WHEN starts_with(object_key, 'raw/weather/New_York') THEN 'staging_weather'
            WHEN starts_with(object_key, 'raw/taxi/New_York/taxi_zone_lookup') THEN 'taxi_locations' END AS target,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN
            [nullif(CASE WHEN starts_with(text, '"') THEN replace(text[2:-2], '""', '"') ELSE text END, '')
                FOR text IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] END AS field
    FROM landing_lines
), landed AS (
    SELECT *,
        CASE target
            WHEN 'staging_taxi' THEN ['small', 'time', 'time', 'real', 'real', 'real', 'flag']
                || repeat(['small'], 3) || repeat(['money'], 9)
            WHEN 'staging_weather' THEN ['big', 'small', 'small', 'small', 'real', 'small', 'real', 'small', 'text']
            WHEN 'taxi_locations' THEN ['small', 'text', 'text', 'text'] END AS kinds,
        coalesce(len(field) = len(kinds), false) AND list_bool_and([text IS NULL OR CASE kinds[place]
            WHEN 'flag' THEN length(text) = 1
            WHEN 'text' THEN length(text) <= 255
            WHEN 'time' THEN coalesce(strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text, false)
            WHEN 'real' THEN regexp_full_match(text, '-?\d+(\.\d+)?') AND isfinite(try_cast(text AS DOUBLE))
            WHEN 'money' THEN regexp_full_match(text, '-?\d+(\.\d+)?') AND try_cast(text AS DECIMAL(12, 2)) IS NOT NULL
            WHEN 'small' THEN regexp_full_match(text, '-?\d+(\.0+)?') AND try_cast(text AS SMALLINT) IS NOT NULL
            WHEN 'big' THEN regexp_full_match(text, '-?\d+(\.0+)?') AND try_cast(text AS BIGINT) IS NOT NULL
            END FOR text, place IN field]) AS well_formed
    FROM split_lines
)
