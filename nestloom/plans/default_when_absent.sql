-- Loans with their counterparty or a default one, and rating counts, stated independently in DuckDB SQL over views named like the tables.
WITH cp AS (
    SELECT line_id, t[1] AS id, t[2] AS name, t[3] AS type
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM counterparty_lines)
    WHERE len(t) >= 3
),
ra AS (
    SELECT line_id, file_name, t[1] AS counterpartyId, t[2] AS type, t[3] AS grade, t[4] AS validFrom, t[5] AS validTill
    FROM (SELECT line_id, file_name, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM rating_lines)
    WHERE len(t) >= 5
),
n AS (SELECT counterpartyId AS nid, count(*) AS n FROM ra GROUP BY counterpartyId)
SELECT l.loan_id, cp.line_id AS cp_line_id,
       CASE WHEN cp.line_id IS NULL THEN struct_pack(id := l.counterparty_id, name := NULL::VARCHAR, type := NULL::VARCHAR)
            ELSE struct_pack(id := cp.id, name := cp.name, type := cp.type) END AS counterparty,
       coalesce(n.n, 0) AS n_ratings
FROM loans l LEFT JOIN cp ON l.counterparty_id = cp.id LEFT JOIN n ON l.counterparty_id = n.nid
