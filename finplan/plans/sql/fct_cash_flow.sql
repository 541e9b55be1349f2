-- fct_cash_flow: reference result in DuckDB over the stored tables registered as views.
WITH stg_bank AS (
SELECT * EXCLUDE (_source) FROM bank_txns WHERE bank_ref IS NOT NULL AND txn_date IS NOT NULL
),
dim_subsidiary AS (
SELECT md5(subsidiary_code) AS subsidiary_key, subsidiary_code, subsidiary_name, industry, reporting_currency,
       coalesce(subsidiary_code = 'GROUP', false) AS is_group_entity, is_active
FROM cost_centers
QUALIFY row_number() OVER (PARTITION BY subsidiary_code ORDER BY cost_center_code) = 1
),
dim_account AS (
SELECT md5(coalesce(CAST(gl_account_code AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS account_key, gl_account_code, account_name,
       account_type, pnl_line, financial_statement, normal_balance, sort_order, is_active,
       CAST(CASE WHEN account_type = 'Revenue' THEN -1 ELSE 1 END AS INTEGER) AS sign_convention
FROM accounts WHERE is_active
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
)
SELECT * FROM fct_cash
