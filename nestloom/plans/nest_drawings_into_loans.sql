-- Loans with their drawings nested, stated independently in DuckDB SQL over views named like the tables.
WITH d AS (SELECT loan_id AS did, list(struct_pack(drawing_id := drawing_id, outstanding := outstanding, start_date := start_date, end_date := end_date) ORDER BY drawing_id NULLS FIRST, outstanding.amount NULLS FIRST, outstanding.currency NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST) AS drawings FROM drawings WHERE loan_id IS NOT NULL GROUP BY loan_id)
SELECT l.loan_id, l.counterparty_id, coalesce(d.drawings, []) AS drawings FROM loans l LEFT JOIN d ON l.loan_id = d.did
