-- All rating records per counterparty id, stated independently in DuckDB SQL over views named like the tables.
WITH ra AS (
    SELECT line_id, file_name, t[1] AS counterpartyId, t[2] AS type, t[3] AS grade, t[4] AS validFrom, t[5] AS validTill
    FROM (SELECT line_id, file_name, CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM rating_lines)
    WHERE len(t) >= 5
)
SELECT counterpartyId, list(struct_pack(counterpartyId := counterpartyId, type := type, grade := grade, validFrom := validFrom, validTill := validTill) ORDER BY type, grade, validFrom, validTill) AS ratings, count(*) AS n
FROM ra GROUP BY counterpartyId
