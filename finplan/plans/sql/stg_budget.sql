-- stg_budget: reference result in DuckDB over the stored tables registered as views.
WITH stg_budget AS (
SELECT fiscal_year, fiscal_month, gl_account, account_type, cost_center, subsidiary, budget_amount AS budget_amount_php,
       scenario, version, _loaded_at
FROM budget_lines WHERE budget_amount IS NOT NULL AND fiscal_year IS NOT NULL
)
SELECT * FROM stg_budget
