-- build_core_tables: reference result in DuckDB over the stored tables registered as views.
WITH dim_account AS (
SELECT md5(coalesce(CAST(gl_account_code AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS account_key, gl_account_code, account_name,
       account_type, pnl_line, financial_statement, normal_balance, sort_order, is_active,
       CAST(CASE WHEN account_type = 'Revenue' THEN -1 ELSE 1 END AS INTEGER) AS sign_convention
FROM accounts WHERE is_active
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
stg_gl AS (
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
stg_budget AS (
SELECT fiscal_year, fiscal_month, gl_account, account_type, cost_center, subsidiary, budget_amount AS budget_amount_php,
       scenario, version, _loaded_at
FROM budget_lines WHERE budget_amount IS NOT NULL AND fiscal_year IS NOT NULL
),
stg_forecast AS (
SELECT fiscal_year, fiscal_month, gl_account, cost_center, subsidiary, forecast_amount AS forecast_amount_php,
       currency, scenario, version, created_date, created_by, _loaded_at
FROM forecast_lines WHERE forecast_amount IS NOT NULL AND fiscal_year IS NOT NULL AND version IN ('RF1', 'RF2', 'RF3')
),
dim_scenario_c AS (
SELECT 'Actual' AS scenario_type, 'ACTUAL' AS version FROM stg_gl HAVING count(*) > 0
UNION ALL SELECT DISTINCT 'Budget', version FROM stg_budget
UNION ALL SELECT DISTINCT 'Revised Forecast', version FROM stg_forecast
),
stg_roster AS (
SELECT * EXCLUDE (_source) FROM roster WHERE employee_id IS NOT NULL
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
fct_gl AS (
SELECT g.journal_id, g.date_key, g.p_year AS fiscal_year, g.p_month AS fiscal_month, g.account_key,
       c.cost_center_key, s.subsidiary_key, md5('Actual-ACTUAL') AS scenario_key,
       g.debit_amount, g.credit_amount, g.net_amount, g.currency,
       CAST(round(g.net_amount * CASE WHEN g.currency = 'PHP' THEN 1 ELSE coalesce(g.rate, 1) END * g.sgn, 2) AS DECIMAL(18,2)) AS net_amount_php,
       g.entry_source, g._loaded_at
FROM gl_conv g
LEFT JOIN dim_cost_center c ON g.cost_center = c.cost_center_code
LEFT JOIN dim_subsidiary s ON g.subsidiary = s.subsidiary_code
),
fct_budget AS (
SELECT md5(concat_ws('-', coalesce(CAST(b.fiscal_year AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(b.fiscal_month AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(b.gl_account, '_dbt_utils_surrogate_key_null_'), coalesce(b.cost_center, '_dbt_utils_surrogate_key_null_'), coalesce(b.subsidiary, '_dbt_utils_surrogate_key_null_'), coalesce(b.version, '_dbt_utils_surrogate_key_null_'))) AS budget_key,
       b.fiscal_year, b.fiscal_month, a.account_key, c.cost_center_key, s.subsidiary_key,
       md5('Budget-' || coalesce(b.version, '_dbt_utils_surrogate_key_null_')) AS scenario_key, b.budget_amount_php, b.version
FROM stg_budget b
LEFT JOIN dim_account a ON b.gl_account = a.gl_account_code
LEFT JOIN dim_cost_center c ON b.cost_center = c.cost_center_code
LEFT JOIN dim_subsidiary s ON b.subsidiary = s.subsidiary_code
),
fct_forecast AS (
SELECT md5(concat_ws('-', coalesce(CAST(b.fiscal_year AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(b.fiscal_month AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(b.gl_account, '_dbt_utils_surrogate_key_null_'), coalesce(b.cost_center, '_dbt_utils_surrogate_key_null_'), coalesce(b.subsidiary, '_dbt_utils_surrogate_key_null_'), coalesce(b.version, '_dbt_utils_surrogate_key_null_'))) AS forecast_key,
       b.fiscal_year, b.fiscal_month, a.account_key, c.cost_center_key, s.subsidiary_key,
       md5('Revised Forecast-' || coalesce(b.version, '_dbt_utils_surrogate_key_null_')) AS scenario_key, b.forecast_amount_php, b.version
FROM stg_forecast b
LEFT JOIN dim_account a ON b.gl_account = a.gl_account_code
LEFT JOIN dim_cost_center c ON b.cost_center = c.cost_center_code
LEFT JOIN dim_subsidiary s ON b.subsidiary = s.subsidiary_code
),
stg_bank AS (
SELECT * EXCLUDE (_source) FROM bank_txns WHERE bank_ref IS NOT NULL AND txn_date IS NOT NULL
),
fct_cash AS (
SELECT b.bank_ref, CASE WHEN b.txn_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN b.txn_date END AS date_key,
       CASE WHEN b.txn_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(year(b.txn_date) AS INTEGER) END AS fiscal_year,
       CASE WHEN b.txn_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(month(b.txn_date) AS INTEGER) END AS fiscal_month,
       s.subsidiary_key, a.account_key, b.debit_amount AS outflow_php, b.credit_amount AS inflow_php,
       b.net_amount AS net_cash_php, b.cf_category, b._loaded_at
FROM stg_bank b
LEFT JOIN dim_subsidiary s ON b.subsidiary = s.subsidiary_code
LEFT JOIN dim_account a ON a.gl_account_code = CASE b.cf_category WHEN 'Operating' THEN '4001' WHEN 'Investing' THEN '6004'
                                                  WHEN 'Financing' THEN '7001' ELSE '4001' END
),
stg_ap_ar AS (
SELECT invoice_id, doc_type, invoice_date, due_date, fiscal_year, fiscal_month, subsidiary, counterparty, amount_php,
       status, paid_date, CAST(coalesce(paid_date, DATE '2027-01-01') - invoice_date AS INTEGER) AS days_outstanding, _loaded_at
FROM invoices WHERE invoice_id IS NOT NULL
),
fct_ap_ar AS (
SELECT md5(i.invoice_id) AS ap_ar_key, i.invoice_id, i.doc_type,
       CASE WHEN i.invoice_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN i.invoice_date END AS invoice_date_key,
       i.fiscal_year, i.fiscal_month, s.subsidiary_key, i.counterparty, i.amount_php,
       CAST(CASE WHEN i.doc_type = 'AP' THEN -i.amount_php ELSE i.amount_php END AS DECIMAL(18,2)) AS signed_amount_php,
       i.status, i.due_date, i.paid_date, i.days_outstanding, i._loaded_at
FROM stg_ap_ar i LEFT JOIN dim_subsidiary s ON i.subsidiary = s.subsidiary_code
),
stg_ic AS (
SELECT * EXCLUDE (_source) FROM ic_postings
WHERE intercompany_id IS NOT NULL AND from_subsidiary <> to_subsidiary
),
fct_ic AS (
SELECT i.intercompany_id, CASE WHEN i.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN i.posting_date END AS date_key,
       CASE WHEN i.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(year(i.posting_date) AS INTEGER) END AS fiscal_year,
       CASE WHEN i.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(month(i.posting_date) AS INTEGER) END AS fiscal_month,
       f.subsidiary_key AS from_subsidiary_key, t.subsidiary_key AS to_subsidiary_key, i.ic_type, i.amount_php, i._loaded_at
FROM stg_ic i
LEFT JOIN dim_subsidiary f ON i.from_subsidiary = f.subsidiary_code
LEFT JOIN dim_subsidiary t ON i.to_subsidiary = t.subsidiary_code
)
SELECT 'dim_date' AS table_name, CAST(730 AS BIGINT) AS rows
UNION ALL SELECT 'dim_account' AS table_name, count(*) AS rows FROM dim_account
UNION ALL SELECT 'dim_cost_center' AS table_name, count(*) AS rows FROM dim_cost_center
UNION ALL SELECT 'dim_subsidiary' AS table_name, count(*) AS rows FROM dim_subsidiary
UNION ALL SELECT 'dim_scenario' AS table_name, count(*) AS rows FROM dim_scenario_c
UNION ALL SELECT 'dim_employee' AS table_name, count(*) AS rows FROM stg_roster
UNION ALL SELECT 'fct_gl_actuals' AS table_name, count(*) AS rows FROM fct_gl
UNION ALL SELECT 'fct_budget' AS table_name, count(*) AS rows FROM fct_budget
UNION ALL SELECT 'fct_forecast' AS table_name, count(*) AS rows FROM fct_forecast
UNION ALL SELECT 'fct_cash_flow' AS table_name, count(*) AS rows FROM fct_cash
UNION ALL SELECT 'fct_ap_ar' AS table_name, count(*) AS rows FROM fct_ap_ar
UNION ALL SELECT 'fct_intercompany' AS table_name, count(*) AS rows FROM fct_ic
