-- Person profiles with knowledge and interest lists, stated independently in DuckDB SQL over views named like the tables.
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
),
k AS (SELECT personId AS kid, list(struct_pack(personId := personId, name := name, level := level) ORDER BY name, level) AS knowledge FROM kn GROUP BY personId),
i AS (SELECT personId AS iid, list(interest ORDER BY interest) AS interests FROM it GROUP BY personId)
SELECT pe.line_id, pe.id, pe.forename, pe.surname, coalesce(k.knowledge, []) AS knowledge, coalesce(i.interests, []) AS interests
FROM pe LEFT JOIN k ON pe.id = k.kid LEFT JOIN i ON pe.id = i.iid
