-- Drawing ids on several rows, exact repeats told from corrections, stated independently in DuckDB SQL over views named like the tables.
WITH v AS (SELECT drawing_id, loan_id, outstanding, start_date, end_date, count(*) AS c
           FROM drawings GROUP BY ALL)
SELECT drawing_id, sum(c) AS rows, count(*) AS distinct_rows, count(*) > 1 AS corrected
FROM v GROUP BY drawing_id HAVING sum(c) >= 2
