-- Counterparty import as XML lines, stated independently in DuckDB SQL.
WITH cp AS (
    SELECT line_id, t[1] AS id, t[2] AS name, t[3] AS type
    FROM (
        SELECT line_id,
               CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ';'), ';') END AS t
        FROM counterparty_lines)
    WHERE len(t) >= 3
),
r AS (
    SELECT t[1] AS cid, t[2] AS type, t[3] AS grade, t[4] AS valid_from, t[5] AS valid_till
    FROM (
        SELECT CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ';'), ';') END AS t
        FROM rating_lines)
    WHERE len(t) >= 5
),
g AS (
    SELECT cid, count(*) AS n,
           string_agg(
               '<rating><type>' || replace(replace(replace(type, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
               || '</type><grade>' || replace(replace(replace(grade, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
               || '</grade><validFrom>' || replace(replace(replace(valid_from, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
               || '</validFrom><validTill>' || replace(replace(replace(valid_till, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
               || '</validTill></rating>',
               '' ORDER BY type, grade, valid_from, valid_till) AS body
    FROM r
    GROUP BY cid
)
SELECT cp.line_id,
       cp.id,
       CAST(coalesce(g.n, 0) AS INTEGER) AS n_ratings,
       '<counterparty><id>' || replace(replace(replace(cp.id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
       || '</id><name>' || replace(replace(replace(cp.name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
       || '</name><type>' || replace(replace(replace(cp.type, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
       || '</type>' || coalesce('<ratings>' || g.body || '</ratings>', '<ratings/>')
       || '</counterparty>' AS xml
FROM cp
LEFT JOIN g ON cp.id = g.cid
