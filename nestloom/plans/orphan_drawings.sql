-- Drawings that attach to no loan, stated independently in DuckDB SQL over views named like the tables.
SELECT drawing_id, loan_id, 'null_loan' AS reason FROM drawings WHERE loan_id IS NULL
UNION ALL
SELECT drawing_id, loan_id, 'unknown_loan' AS reason FROM drawings
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans)
