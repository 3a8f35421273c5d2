-- Persons and interests joined by text key, null when none, stated independently in DuckDB SQL over views named like the tables.
WITH p AS (
    SELECT line_id, t[1] AS key, t AS tokens
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM person_lines)
    WHERE len(t) >= 1
),
iv AS (
    SELECT t[1] AS key, t[2] AS interest
    FROM (SELECT CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM interest_lines)
    WHERE len(t) >= 2
),
g AS (SELECT key AS gkey, list(interest ORDER BY interest) AS interests, string_agg(interest, ', ' ORDER BY interest) AS body FROM iv GROUP BY key)
SELECT p.line_id, p.key, p.tokens, g.interests FROM p LEFT JOIN g ON p.key = g.gkey
