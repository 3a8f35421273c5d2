-- Delivered ids nearest to each id that no counterparty has, stated independently in DuckDB SQL over views named like the tables.
-- levenshtein counts bytes here, which is the same for the ASCII ids of the feeds.
WITH cp AS (
    SELECT DISTINCT t[1] AS id
    FROM (SELECT CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM counterparty_lines)
    WHERE len(t) >= 3
),
used AS (
    SELECT t[1] AS id, 1 AS rating, 0 AS loan
    FROM (SELECT CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS t FROM rating_lines)
    WHERE len(t) >= 5
    UNION ALL SELECT counterparty_id, 0, 1 FROM loans WHERE counterparty_id IS NOT NULL
),
orphans AS (
    SELECT id, sum(rating)::BIGINT AS ratings, sum(loan)::BIGINT AS loans FROM used WHERE id NOT IN (SELECT id FROM cp) GROUP BY id
),
near AS (
    SELECT o.id, cp.id AS suggested_id, levenshtein(upper(o.id), upper(cp.id))::INT AS distance
    FROM orphans o JOIN cp ON levenshtein(upper(o.id), upper(cp.id)) <= 2
)
SELECT o.id, n.suggested_id, n.distance, o.ratings, o.loans
FROM orphans o LEFT JOIN (SELECT * FROM near QUALIFY distance = min(distance) OVER (PARTITION BY id)) n ON n.id = o.id
