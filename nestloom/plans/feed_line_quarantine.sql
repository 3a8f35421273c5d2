-- Malformed lines of the five feeds with their reason, stated independently in DuckDB SQL over views named like the tables.
WITH reasons AS (
    SELECT 'counterparty_lines' AS feed, line_id, file_name, line, received_at,
           CASE WHEN len(t) < 3 THEN 'too_few_fields' END AS reason,
           (line = '' OR rtrim(line, ';') = '') AS blank
    FROM (SELECT *, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM counterparty_lines)
    UNION ALL
    SELECT 'rating_lines' AS feed, line_id, file_name, line, received_at,
           CASE WHEN len(t) < 5 THEN 'too_few_fields' END AS reason,
           (line = '' OR rtrim(line, ';') = '') AS blank
    FROM (SELECT *, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM rating_lines)
    UNION ALL
    SELECT 'person_lines' AS feed, line_id, file_name, line, received_at,
           CASE WHEN len(t) < 3 THEN 'too_few_fields' WHEN CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NULL THEN 'bad_integer' END AS reason,
           (line = '' OR rtrim(line, ',') = '') AS blank
    FROM (SELECT *, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM person_lines)
    UNION ALL
    SELECT 'knowledge_lines' AS feed, line_id, file_name, line, received_at,
           CASE WHEN len(t) < 3 THEN 'too_few_fields' WHEN CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NULL THEN 'bad_integer' END AS reason,
           (line = '' OR rtrim(line, ',') = '') AS blank
    FROM (SELECT *, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM knowledge_lines)
    UNION ALL
    SELECT 'interest_lines' AS feed, line_id, file_name, line, received_at,
           CASE WHEN len(t) < 2 THEN 'too_few_fields' WHEN CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END IS NULL THEN 'bad_integer' END AS reason,
           (line = '' OR rtrim(line, ',') = '') AS blank
    FROM (SELECT *, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM interest_lines)
)
SELECT feed, line_id, reason, line FROM reasons WHERE reason IS NOT NULL
