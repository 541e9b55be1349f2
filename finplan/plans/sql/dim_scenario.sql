-- dim_scenario: reference result in DuckDB over the stored tables registered as views.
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
stg_budget AS (
SELECT fiscal_year, fiscal_month, gl_account, account_type, cost_center, subsidiary, budget_amount AS budget_amount_php,
       scenario, version, _loaded_at
FROM budget_lines WHERE budget_amount IS NOT NULL AND fiscal_year IS NOT NULL
),
stg_forecast AS (
SELECT fiscal_year, fiscal_month, gl_account, cost_center, subsidiary, forecast_amount AS forecast_amount_php,
       currency, scenario, version, created_date, created_by, _loaded_at
FROM forecast_lines WHERE forecast_amount IS NOT NULL AND fiscal_year IS NOT NULL AND version IN ('RF1', 'RF2', 'RF3')
)
SELECT md5(scenario_type || '-' || coalesce(version, '_dbt_utils_surrogate_key_null_')) AS scenario_key, scenario_type, version, scenario_order, created_date
FROM (SELECT 'Actual' AS scenario_type, 'ACTUAL' AS version, 1 AS scenario_order, CAST(min(_loaded_at) AS DATE) AS created_date
      FROM stg_gl HAVING count(*) > 0
      UNION ALL
      SELECT 'Budget', version, 2, CAST(min(_loaded_at) AS DATE) FROM stg_budget GROUP BY version
      UNION ALL
      SELECT 'Revised Forecast', version, 4, CAST(min(_loaded_at) AS DATE) FROM stg_forecast GROUP BY version)
