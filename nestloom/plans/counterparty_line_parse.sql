-- Valid counterparty lines by position, stated independently in DuckDB SQL over views named like the tables.
WITH cp AS (
    SELECT line_id, t[1] AS id, t[2] AS name, t[3] AS type
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM counterparty_lines)
    WHERE len(t) >= 3
)
SELECT line_id, id, name, type FROM cp
