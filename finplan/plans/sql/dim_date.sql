-- dim_date: reference result in DuckDB over the stored tables registered as views.
SELECT d.date_key, CAST(year(d.date_key) AS INTEGER) AS calendar_year, CAST(month(d.date_key) AS INTEGER) AS calendar_month,
       CAST(day(d.date_key) AS INTEGER) AS day_of_month, strftime(d.date_key, '%b') AS month_name,
       strftime(d.date_key, '%a') AS day_name, CAST(quarter(d.date_key) AS INTEGER) AS calendar_quarter,
       CAST(dayofweek(d.date_key) AS INTEGER) AS day_of_week, CAST(dayofyear(d.date_key) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d.date_key) AS INTEGER) AS week_of_year, CAST(year(d.date_key) AS INTEGER) AS fiscal_year,
       CAST(month(d.date_key) AS INTEGER) AS fiscal_month, CAST(quarter(d.date_key) AS INTEGER) AS fiscal_quarter,
       strftime(d.date_key, '%Y-%m') AS period_name, coalesce(l.period_status, 'OPEN') AS period_status,
       coalesce(l.period_status, 'OPEN') = 'CLOSED' AS is_period_locked, l.closed_date, l.closed_by
FROM (SELECT CAST(t.d AS DATE) AS date_key FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)) d
LEFT JOIN period_locks l ON l.fiscal_year = year(d.date_key) AND l.fiscal_month = month(d.date_key)
