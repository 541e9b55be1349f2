-- missing_fx_rates: reference result in DuckDB over the stored tables registered as views.
WITH stg_gl AS (
SELECT journal_id, posting_date, fiscal_year, fiscal_month, gl_account, account_type, cost_center, subsidiary,
       debit_amount, credit_amount, CAST(debit_amount - credit_amount AS DECIMAL(18,2)) AS net_amount, currency,
       'ERP' AS entry_source, _loaded_at
FROM gl_lines WHERE journal_id IS NOT NULL
UNION ALL
SELECT adjustment_id, posting_date, CAST(year(posting_date) AS INTEGER), CAST(month(posting_date) AS INTEGER),
       gl_account, CAST(NULL AS VARCHAR), cost_center, subsidiary,
       CAST(CASE WHEN amount > 0 THEN amount ELSE 0 END AS DECIMAL(18,2)), CAST(CASE WHEN amount < 0 THEN -amount ELSE 0 END AS DECIMAL(18,2)),
       amount, 'PHP', 'EXCEL_UPLOAD', _loaded_at
FROM gl_adjustments
),
fx AS (
SELECT fiscal_year AS fy, fiscal_month AS fm, max(usd_php_rate) AS rate FROM fx_rates GROUP BY 1, 2
)
SELECT p_year AS fiscal_year, p_month AS fiscal_month, currency, count(*) AS line_count, CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_amount
FROM (SELECT g.currency, g.net_amount,
             CASE WHEN g.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(year(g.posting_date) AS INTEGER) END AS p_year,
             CASE WHEN g.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(month(g.posting_date) AS INTEGER) END AS p_month
      FROM stg_gl g) x
WHERE currency IS DISTINCT FROM 'PHP'
  AND NOT EXISTS (SELECT 1 FROM fx WHERE fx.fy = x.p_year AND fx.fm = x.p_month)
GROUP BY 1, 2, 3
