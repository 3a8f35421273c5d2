-- Counterparties with ratings in the parenthesis text style, stated independently in DuckDB SQL over views named like the tables.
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
g AS (SELECT counterpartyId AS gid, string_agg('Rating(counterpartyId=' || counterpartyId || ', type=' || type || ', grade=' || grade || ', validFrom=' || validFrom || ', validTill=' || validTill || ')', ', ' ORDER BY type, grade, validFrom, validTill) AS body FROM ra GROUP BY counterpartyId)
SELECT cp.line_id,
       'Counterparty(id=' || cp.id || ', name=' || cp.name || ', type=' || cp.type || ', ratings=[' || coalesce(g.body, '') || '])' AS line
FROM cp LEFT JOIN g ON cp.id = g.gid
