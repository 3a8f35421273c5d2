-- Valid knowledge lines with a strict integer person id, stated independently in DuckDB SQL over views named like the tables.
WITH kn AS (
    SELECT line_id, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS personId, t[2] AS name, t[3] AS level
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM knowledge_lines)
    WHERE len(t) >= 3 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NOT NULL
)
SELECT line_id, personId, name, level FROM kn
