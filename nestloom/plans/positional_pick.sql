-- First and second token of interest lines, stated independently in DuckDB SQL over views named like the tables.
SELECT line_id, t[1] AS key, t[2] AS value
FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM interest_lines)
WHERE len(t) >= 2
