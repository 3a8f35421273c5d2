-- Counterparty ids on two or more valid lines, stated independently in DuckDB SQL over views named like the tables.
WITH cp AS (
    SELECT line_id, t[1] AS id, t[2] AS name, t[3] AS type
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM counterparty_lines)
    WHERE len(t) >= 3
)
SELECT id, count(*) AS lines, CAST(count(DISTINCT name) AS INTEGER) AS distinct_names,
       list_sort(list(DISTINCT name)) AS names, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM cp GROUP BY id HAVING count(*) >= 2
