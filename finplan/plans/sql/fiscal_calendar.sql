-- fiscal_calendar: reference result in DuckDB over the stored tables registered as views.
SELECT y AS fiscal_year, CAST(m AS INTEGER) AS fiscal_month, CAST((m - 1) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       printf('%04d-%02d', y, m) AS period_name, printf('%04d-Q%d', y, (m - 1) // 3 + 1) AS quarter_name,
       (m - 1) // 3 + 1 = 4 AS is_q4, m = 12 AS is_year_end
FROM (SELECT DISTINCT fiscal_year AS y FROM period_locks WHERE fiscal_year IS NOT NULL), range(1, 13) t(m)
