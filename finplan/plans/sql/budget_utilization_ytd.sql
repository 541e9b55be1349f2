-- budget_utilization_ytd: reference result in DuckDB over the stored tables registered as views.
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
),
stg_budget AS (
SELECT fiscal_year, fiscal_month, gl_account, account_type, cost_center, subsidiary, budget_amount AS budget_amount_php,
       scenario, version, _loaded_at
FROM budget_lines WHERE budget_amount IS NOT NULL AND fiscal_year IS NOT NULL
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
stg_forecast AS (
SELECT fiscal_year, fiscal_month, gl_account, cost_center, subsidiary, forecast_amount AS forecast_amount_php,
       currency, scenario, version, created_date, created_by, _loaded_at
FROM forecast_lines WHERE forecast_amount IS NOT NULL AND fiscal_year IS NOT NULL AND version IN ('RF1', 'RF2', 'RF3')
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
fc_all AS (
SELECT fiscal_year, fiscal_month, account_key, cost_center_key, subsidiary_key, sum(forecast_amount_php) AS amt FROM fct_forecast GROUP BY ALL
),
cells_all AS (
SELECT coalesce(a.fiscal_year, b.fiscal_year, f.fiscal_year) AS fiscal_year,
       coalesce(a.fiscal_month, b.fiscal_month, f.fiscal_month) AS fiscal_month,
       coalesce(a.account_key, b.account_key, f.account_key) AS account_key,
       coalesce(a.cost_center_key, b.cost_center_key, f.cost_center_key) AS cost_center_key,
       coalesce(a.subsidiary_key, b.subsidiary_key, f.subsidiary_key) AS subsidiary_key,
       CAST(coalesce(a.amt, 0) AS DECIMAL(18,2)) AS actual_php, CAST(coalesce(b.amt, 0) AS DECIMAL(18,2)) AS budget_php,
       CAST(coalesce(f.amt, 0) AS DECIMAL(18,2)) AS forecast_php
FROM (SELECT fiscal_year, fiscal_month, account_key, cost_center_key, subsidiary_key, sum(net_amount_php) AS amt FROM fct_gl GROUP BY ALL) a
FULL OUTER JOIN (SELECT fiscal_year, fiscal_month, account_key, cost_center_key, subsidiary_key, sum(budget_amount_php) AS amt FROM fct_budget GROUP BY ALL) b
  ON a.fiscal_year = b.fiscal_year AND a.fiscal_month = b.fiscal_month AND a.account_key = b.account_key
 AND a.cost_center_key = b.cost_center_key AND a.subsidiary_key = b.subsidiary_key
FULL OUTER JOIN fc_all f
  ON coalesce(a.fiscal_year, b.fiscal_year) = f.fiscal_year AND coalesce(a.fiscal_month, b.fiscal_month) = f.fiscal_month
 AND coalesce(a.account_key, b.account_key) = f.account_key AND coalesce(a.cost_center_key, b.cost_center_key) = f.cost_center_key
 AND coalesce(a.subsidiary_key, b.subsidiary_key) = f.subsidiary_key
),
variance AS (
SELECT v.fiscal_year, v.fiscal_month, v.account_key, a.gl_account_code, a.account_name, a.account_type, a.pnl_line,
       c.cost_center_code, c.department, s.subsidiary_code, s.subsidiary_name,
       v.actual_php, v.budget_php, v.forecast_php,
       CAST(v.actual_php - v.budget_php AS DECIMAL(18,2)) AS variance_vs_budget_php,
       CAST(v.actual_php - v.forecast_php AS DECIMAL(18,2)) AS variance_vs_forecast_php,
       CASE WHEN (abs(v.budget_php)) = 0 THEN NULL ELSE CAST(CAST(sign(v.actual_php - v.budget_php) * sign(abs(v.budget_php)) * ((CAST(abs(v.actual_php - v.budget_php) * 100 AS HUGEINT) * 20000 + CAST(abs(abs(v.budget_php)) * 100 AS HUGEINT)) // (2 * CAST(abs(abs(v.budget_php)) * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS variance_pct_vs_budget
FROM cells_all v
LEFT JOIN dim_account a ON v.account_key = a.account_key
LEFT JOIN dim_cost_center c ON v.cost_center_key = c.cost_center_key
LEFT JOIN dim_subsidiary s ON v.subsidiary_key = s.subsidiary_key
)
SELECT fiscal_year, fiscal_month, subsidiary_code, account_type, actual_ytd_php, budget_ytd_php,
       CASE WHEN (budget_ytd_php) = 0 THEN NULL ELSE CAST(CAST(sign(actual_ytd_php) * sign(budget_ytd_php) * ((CAST(abs(actual_ytd_php) * 100 AS HUGEINT) * 20000 + CAST(abs(budget_ytd_php) * 100 AS HUGEINT)) // (2 * CAST(abs(budget_ytd_php) * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS utilization_pct
FROM (SELECT a.fiscal_year, a.fiscal_month, a.subsidiary_code, a.account_type,
             CAST(sum(b.actual) AS DECIMAL(18,2)) AS actual_ytd_php, CAST(sum(b.budget) AS DECIMAL(18,2)) AS budget_ytd_php
      FROM (SELECT DISTINCT fiscal_year, fiscal_month, subsidiary_code, account_type FROM variance
            WHERE fiscal_year IS NOT NULL AND fiscal_month IS NOT NULL) a
      JOIN (SELECT fiscal_year, fiscal_month, subsidiary_code, account_type, sum(actual_php) AS actual, sum(budget_php) AS budget
            FROM variance WHERE fiscal_year IS NOT NULL AND fiscal_month IS NOT NULL GROUP BY ALL) b
        ON a.subsidiary_code IS NOT DISTINCT FROM b.subsidiary_code AND a.account_type IS NOT DISTINCT FROM b.account_type
       AND a.fiscal_year = b.fiscal_year AND b.fiscal_month <= a.fiscal_month
      GROUP BY 1, 2, 3, 4)
