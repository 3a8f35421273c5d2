-- Valid ratings whose counterparty id no valid counterparty line has, stated independently in DuckDB SQL over views named like the tables.
WITH cp AS (
    SELECT line_id, t[1] AS id, t[2] AS name, t[3] AS type
    FROM (SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM counterparty_lines)
    WHERE len(t) >= 3
),
ra AS (
    SELECT line_id, file_name, t[1] AS counterpartyId, t[2] AS type, t[3] AS grade, t[4] AS validFrom, t[5] AS validTill
    FROM (SELECT line_id, file_name, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM rating_lines)
    WHERE len(t) >= 5
)
SELECT ra.line_id, ra.counterpartyId AS counterparty_id, ra.file_name,
       EXISTS (SELECT 1 FROM cp WHERE lower(regexp_replace(cp.id, '^\s+|\s+$', '', 'g'))
                                   = lower(regexp_replace(ra.counterpartyId, '^\s+|\s+$', '', 'g'))) AS near_match
FROM ra WHERE NOT EXISTS (SELECT 1 FROM cp WHERE cp.id = ra.counterpartyId)
