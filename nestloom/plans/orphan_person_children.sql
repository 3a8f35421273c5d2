-- Knowledge and interest lines without a valid person, stated independently in DuckDB SQL over views named like the tables.
WITH pe AS (
    SELECT line_id, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS id, t[1] AS token, t[2] AS forename, t[3] AS surname
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM person_lines)
    WHERE len(t) >= 3 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NOT NULL
),
kn AS (
    SELECT line_id, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS personId, t[2] AS name, t[3] AS level
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM knowledge_lines)
    WHERE len(t) >= 3 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NOT NULL
),
it AS (
    SELECT line_id, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS personId, t[1] AS token, t[2] AS interest
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM interest_lines)
    WHERE len(t) >= 2 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NOT NULL
)
SELECT 'knowledge_lines' AS feed, line_id, personId FROM kn WHERE personId NOT IN (SELECT id FROM pe)
UNION ALL
SELECT 'interest_lines' AS feed, line_id, personId FROM it WHERE personId NOT IN (SELECT id FROM pe)
