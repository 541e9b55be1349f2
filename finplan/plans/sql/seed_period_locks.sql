-- seed_period_locks: reference result in DuckDB over the stored tables registered as views.
SELECT * FROM period_locks
UNION ALL
SELECT CAST(y AS INTEGER), CAST(m AS INTEGER), 'OPEN', CAST(NULL AS DATE), CAST(NULL AS VARCHAR)
FROM range(2024, 2028) t(y), range(1, 13) u(m)
WHERE NOT EXISTS (SELECT 1 FROM period_locks l WHERE l.fiscal_year = y AND l.fiscal_month = m)
