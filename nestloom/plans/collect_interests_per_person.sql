-- All interests per person id, stated independently in DuckDB SQL over views named like the tables.
WITH it AS (
    SELECT line_id, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS personId, t[1] AS token, t[2] AS interest
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM interest_lines)
    WHERE len(t) >= 2 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NOT NULL
)
SELECT personId, list(interest ORDER BY interest) AS interests, count(*) AS n FROM it GROUP BY personId
