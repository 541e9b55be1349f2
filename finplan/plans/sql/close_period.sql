-- close_period: reference result in DuckDB over the stored tables registered as views.
SELECT * FROM period_locks WHERE NOT (fiscal_year = 2026 AND fiscal_month = 4)
UNION ALL
SELECT 2026, 4, 'CLOSED', DATE '2026-05-09', 'Ma. Concepción D''Angelo'
