-- Each loan with its drawings as one XML line, stated independently in DuckDB SQL over views named like the tables.
WITH d AS (
    SELECT loan_id AS did, count(*) AS n,
           string_agg('<drawing>' || coalesce('<id>' || replace(replace(replace(CAST(drawing_id AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</id>', '') || CASE WHEN outstanding IS NULL THEN '' ELSE '<outstanding>' || coalesce('<amount>' || replace(replace(replace(CAST(outstanding.amount AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</amount>', '') || coalesce('<currency>' || replace(replace(replace(outstanding.currency, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</currency>', '') || '</outstanding>' END || coalesce('<startDate>' || replace(replace(replace(CAST(start_date AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</startDate>', '') || coalesce('<endDate>' || replace(replace(replace(CAST(end_date AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</endDate>', '') || '</drawing>', '' ORDER BY drawing_id NULLS FIRST, outstanding.amount NULLS FIRST, outstanding.currency NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST) AS body
    FROM drawings WHERE loan_id IS NOT NULL GROUP BY loan_id
),
lx AS (
    SELECT l.loan_id, l.counterparty_id, CAST(coalesce(d.n, 0) AS INTEGER) AS n_drawings,
           '<loan>' || coalesce('<id>' || replace(replace(replace(CAST(l.loan_id AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</id>', '')
           || coalesce('<startDate>' || replace(replace(replace(CAST(l.start_date AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</startDate>', '')
           || coalesce('<endDate>' || replace(replace(replace(CAST(l.end_date AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</endDate>', '')
           || coalesce('<countpartyId>' || replace(replace(replace(l.counterparty_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</countpartyId>', '')
           || CASE WHEN l.commitment IS NULL THEN '' ELSE '<committment>' || coalesce('<amount>' || replace(replace(replace(CAST(l.commitment.amount AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</amount>', '') || coalesce('<currency>' || replace(replace(replace(l.commitment.currency, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</currency>', '') || '</committment>' END
           || CASE WHEN l.undrawn IS NULL THEN '' ELSE '<undrawn>' || coalesce('<amount>' || replace(replace(replace(CAST(l.undrawn.amount AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</amount>', '') || coalesce('<currency>' || replace(replace(replace(l.undrawn.currency, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</currency>', '') || '</undrawn>' END
           || coalesce('<drawings>' || d.body || '</drawings>', '<drawings/>') || '</loan>' AS xml
    FROM loans l LEFT JOIN d ON l.loan_id = d.did
)
SELECT loan_id, n_drawings, xml FROM lx
