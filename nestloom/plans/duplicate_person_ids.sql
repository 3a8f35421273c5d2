-- Person ids on two or more valid person lines, stated independently in DuckDB SQL over views named like the tables.
WITH pe AS (
    SELECT line_id, CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS id, t[1] AS token, t[2] AS forename, t[3] AS surname
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM person_lines)
    WHERE len(t) >= 3 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NOT NULL
)
SELECT id, count(*) AS lines, count(DISTINCT struct_pack(f := forename, s := surname)) AS distinct_names,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM pe GROUP BY id HAVING count(*) >= 2
