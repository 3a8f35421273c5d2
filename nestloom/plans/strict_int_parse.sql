-- Strict 32-bit integers of the first field, stated independently in DuckDB SQL over views named like the tables.
SELECT 'person_lines' AS feed, line_id, token, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER) END AS value
FROM (SELECT line_id, split_part(line, ',', 1) AS token FROM person_lines)
UNION ALL
SELECT 'knowledge_lines' AS feed, line_id, token, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER) END AS value
FROM (SELECT line_id, split_part(line, ',', 1) AS token FROM knowledge_lines)
UNION ALL
SELECT 'interest_lines' AS feed, line_id, token, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER) END AS value
FROM (SELECT line_id, split_part(line, ',', 1) AS token FROM interest_lines)
