-- Used counterparty types against the code list, stated independently in DuckDB SQL over views named like the tables.
WITH cp AS (
    SELECT line_id, t[1] AS id, t[2] AS name, t[3] AS type
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM counterparty_lines)
    WHERE len(t) >= 3
),
used AS (SELECT type, count(*) AS lines FROM cp GROUP BY type)
SELECT coalesce(used.type, k.type_key) AS type, coalesce(used.lines, 0) AS lines,
       k.type_key IS NOT NULL AS in_list, k.ordinal
FROM used FULL OUTER JOIN counterparty_types k ON used.type = k.type_key
