-- Each person's interests as one bracketed text, stated independently in DuckDB SQL over views named like the tables.
WITH pe AS (
    SELECT line_id, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS id, t[1] AS token, t[2] AS forename, t[3] AS surname
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM person_lines)
    WHERE len(t) >= 3 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NOT NULL
),
it AS (
    SELECT line_id, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS personId, t[1] AS token, t[2] AS interest
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM interest_lines)
    WHERE len(t) >= 2 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NOT NULL
),
i AS (SELECT personId AS iid, string_agg(interest, ', ' ORDER BY interest) AS body FROM it GROUP BY personId)
SELECT pe.line_id, '[' || coalesce(i.body, '') || ']' AS interests_text FROM pe LEFT JOIN i ON pe.id = i.iid
