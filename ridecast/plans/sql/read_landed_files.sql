WITH $landed,
columns AS (SELECT *, max(column_no) OVER (PARTITION BY object_key) AS width FROM ($infer_landing_schema)),
texts AS (
    SELECT object_key, line_no, len(field) AS width, generate_subscripts(field, 1) AS column_no, unnest(field) AS text
    FROM split_lines
    WHERE line_no > 1
)
SELECT object_key, line_no, column_no::INT AS column_no, column_name,
    if(inferred_type = 'bigint', text, NULL)::BIGINT AS bigint_value,
    if(inferred_type = 'double', text, NULL)::DOUBLE AS double_value,
    if(inferred_type = 'timestamp', text, NULL)::TIMESTAMP AS timestamp_value,
    if(inferred_type = 'string', text, NULL) AS string_value
FROM texts JOIN columns USING (object_key, width, column_no)
