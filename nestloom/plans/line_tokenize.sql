-- Raw token lists of every feed line, stated independently in DuckDB SQL over views named like the tables.
SELECT 'counterparty_lines' AS feed, line_id, t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM counterparty_lines)
UNION ALL
SELECT 'rating_lines' AS feed, line_id, t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM rating_lines)
UNION ALL
SELECT 'person_lines' AS feed, line_id, t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM person_lines)
UNION ALL
SELECT 'knowledge_lines' AS feed, line_id, t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM knowledge_lines)
UNION ALL
SELECT 'interest_lines' AS feed, line_id, t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM interest_lines)
