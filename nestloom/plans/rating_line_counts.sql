-- Valid and malformed rating lines, stated independently in DuckDB SQL over views named like the tables.
SELECT count(*) AS lines, count(*) FILTER (WHERE len(t) >= 5) AS valid, count(*) FILTER (WHERE len(t) < 5) AS malformed
FROM (SELECT CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM rating_lines)
