-- fct_budget: reference result in DuckDB over the stored tables registered as views.
WITH stg_budget AS (
SELECT fiscal_year, fiscal_month, gl_account, account_type, cost_center, subsidiary, budget_amount AS budget_amount_php,
       scenario, version, _loaded_at
FROM budget_lines WHERE budget_amount IS NOT NULL AND fiscal_year IS NOT NULL
),
dim_account AS (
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
fct_budget AS (
SELECT md5(concat_ws('-', coalesce(CAST(b.fiscal_year AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(b.fiscal_month AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(b.gl_account, '_dbt_utils_surrogate_key_null_'), coalesce(b.cost_center, '_dbt_utils_surrogate_key_null_'), coalesce(b.subsidiary, '_dbt_utils_surrogate_key_null_'), coalesce(b.version, '_dbt_utils_surrogate_key_null_'))) AS budget_key,
       b.fiscal_year, b.fiscal_month, a.account_key, c.cost_center_key, s.subsidiary_key,
       md5('Budget-' || coalesce(b.version, '_dbt_utils_surrogate_key_null_')) AS scenario_key, b.budget_amount_php, b.version
FROM stg_budget b
LEFT JOIN dim_account a ON b.gl_account = a.gl_account_code
LEFT JOIN dim_cost_center c ON b.cost_center = c.cost_center_code
LEFT JOIN dim_subsidiary s ON b.subsidiary = s.subsidiary_code
)
SELECT * FROM fct_budget
