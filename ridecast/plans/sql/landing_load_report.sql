WITH $landed
SELECT object_key, target, count(*) FILTER (line_no > 1) AS data_lines,
    CASE WHEN target IS NOT NULL THEN count(*) FILTER (line_no > 1 AND NOT well_formed) END AS malformed_lines,
    min(line_no) FILTER (target IS NOT NULL AND line_no > 1 AND NOT well_formed) AS first_bad_line,
    malformed_lines = 0 AS loadable
FROM landed
GROUP BY object_key, target
