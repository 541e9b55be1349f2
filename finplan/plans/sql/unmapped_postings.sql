-- unmapped_postings: reference result in DuckDB over the stored tables registered as views.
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
)
SELECT 'account' AS dimension, gl_account AS raw_value, count(*) AS line_count, CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_amount
FROM stg_gl WHERE gl_account IS NULL OR gl_account NOT IN (SELECT gl_account_code FROM dim_account) GROUP BY 1, 2
UNION ALL
SELECT 'cost_center', cost_center, count(*), CAST(sum(net_amount) AS DECIMAL(18,2))
FROM stg_gl WHERE cost_center IS NULL OR cost_center NOT IN (SELECT cost_center_code FROM dim_cost_center) GROUP BY 1, 2
UNION ALL
SELECT 'subsidiary', subsidiary, count(*), CAST(sum(net_amount) AS DECIMAL(18,2))
FROM stg_gl WHERE subsidiary IS NULL OR subsidiary NOT IN (SELECT subsidiary_code FROM dim_subsidiary) GROUP BY 1, 2
