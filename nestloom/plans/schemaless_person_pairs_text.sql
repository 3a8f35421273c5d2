-- Person lines as key and token list pairs, stated independently in DuckDB SQL over views named like the tables.
SELECT line_id, '(' || t[1] || ',[' || array_to_string(t, ', ') || '])' AS line
FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM person_lines)
WHERE len(t) >= 1
