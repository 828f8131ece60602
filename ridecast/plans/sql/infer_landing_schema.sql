WITH $landed,
cells AS (
    SELECT object_key, line_no, len(field) AS width, generate_subscripts(field, 1) AS column_no, unnest(field) AS text
    FROM split_lines
), headers AS (
    SELECT object_key, width, column_no, coalesce(text, '') AS column_name FROM cells WHERE line_no = 1
)
SELECT object_key, column_no::INT AS column_no, column_name,
    CASE WHEN count(text) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(text, '-?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN count(text) = count_if(strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(text) AS value_count, count(line_no) - count(text) AS empty_count
FROM headers LEFT JOIN (FROM cells WHERE line_no > 1) USING (object_key, width, column_no)
GROUP BY ALL
