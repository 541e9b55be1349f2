-- check_between: reference result in DuckDB over the stored tables registered as views.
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
dim_account AS (
SELECT md5(coalesce(CAST(gl_account_code AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS account_key, gl_account_code, account_name,
       account_type, pnl_line, financial_statement, normal_balance, sort_order, is_active,
       CAST(CASE WHEN account_type = 'Revenue' THEN -1 ELSE 1 END AS INTEGER) AS sign_convention
FROM accounts WHERE is_active
),
fx AS (
SELECT fiscal_year AS fy, fiscal_month AS fm, max(usd_php_rate) AS rate FROM fx_rates GROUP BY 1, 2
),
gl_conv AS (
SELECT g.*, CASE WHEN g.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN g.posting_date END AS date_key,
       CASE WHEN g.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(year(g.posting_date) AS INTEGER) END AS p_year,
       CASE WHEN g.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(month(g.posting_date) AS INTEGER) END AS p_month,
       a.account_key, coalesce(a.sign_convention, 1) AS sgn, fx.rate
FROM stg_gl g
LEFT JOIN dim_account a ON g.gl_account = a.gl_account_code
LEFT JOIN fx ON fx.fy = year(g.posting_date) AND fx.fm = month(g.posting_date) AND g.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
),
dim_cost_center AS (
SELECT md5(coalesce(CAST(cost_center_code AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS cost_center_key, cost_center_code, cost_center_name,
       department, division, subsidiary_code, coalesce(cost_center_code = 'CC-SHARED-SVC', false) AS is_shared_service, is_active
FROM cost_centers
),
dim_subsidiary AS (
SELECT md5(subsidiary_code) AS subsidiary_key, subsidiary_code, subsidiary_name, industry, reporting_currency,
       coalesce(subsidiary_code = 'GROUP', false) AS is_group_entity, is_active
FROM cost_centers
QUALIFY row_number() OVER (PARTITION BY subsidiary_code ORDER BY cost_center_code) = 1
),
fct_gl AS (
SELECT g.journal_id, g.date_key, g.p_year AS fiscal_year, g.p_month AS fiscal_month, g.account_key,
       c.cost_center_key, s.subsidiary_key, md5('Actual-ACTUAL') AS scenario_key,
       g.debit_amount, g.credit_amount, g.net_amount, g.currency,
       CAST(round(g.net_amount * CASE WHEN g.currency = 'PHP' THEN 1 ELSE coalesce(g.rate, 1) END * g.sgn, 2) AS DECIMAL(18,2)) AS net_amount_php,
       g.entry_source, g._loaded_at
FROM gl_conv g
LEFT JOIN dim_cost_center c ON g.cost_center = c.cost_center_code
LEFT JOIN dim_subsidiary s ON g.subsidiary = s.subsidiary_code
)
SELECT 'budget_lines' AS table_name, 'budget_amount' AS column_name, count(*) FILTER (WHERE budget_amount NOT BETWEEN 0 AND 500000000) AS failures FROM budget_lines
UNION ALL SELECT 'forecast_lines', 'forecast_amount', count(*) FILTER (WHERE forecast_amount NOT BETWEEN 0 AND 500000000) FROM forecast_lines
UNION ALL SELECT 'fct_gl_actuals', 'net_amount_php', count(*) FILTER (WHERE net_amount_php NOT BETWEEN -100000000 AND 100000000) FROM fct_gl
