-- latest_closed_period: reference result in DuckDB over the stored tables registered as views.
WITH latest_closed AS (
SELECT fiscal_year, fiscal_month FROM period_locks WHERE period_status = 'CLOSED'
ORDER BY fiscal_year DESC, fiscal_month DESC LIMIT 1
)
SELECT * FROM latest_closed
