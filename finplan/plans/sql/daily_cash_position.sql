-- daily_cash_position: reference result in DuckDB over the stored tables registered as views.
WITH stg_bank AS (
SELECT * EXCLUDE (_source) FROM bank_txns WHERE bank_ref IS NOT NULL AND txn_date IS NOT NULL
),
bank_latest AS (
SELECT * FROM stg_bank QUALIFY row_number() OVER (PARTITION BY bank_ref ORDER BY _loaded_at DESC,
  txn_date DESC NULLS LAST, fiscal_year DESC NULLS LAST, fiscal_month DESC NULLS LAST, bank_account DESC NULLS LAST, subsidiary DESC NULLS LAST, bank_name DESC NULLS LAST, account_type DESC NULLS LAST, description DESC NULLS LAST, reference DESC NULLS LAST, debit_amount DESC NULLS LAST, credit_amount DESC NULLS LAST, net_amount DESC NULLS LAST, running_balance DESC NULLS LAST, currency DESC NULLS LAST, cf_category DESC NULLS LAST) = 1
)
SELECT bank_account, txn_date, txn_count, inflow_php, outflow_php, net_change_php,
       CAST(sum(net_change_php) OVER (PARTITION BY bank_account ORDER BY txn_date) AS DECIMAL(18,2)) AS closing_position_php
FROM (SELECT bank_account, txn_date, count(*) AS txn_count, CAST(coalesce(sum(credit_amount), 0) AS DECIMAL(18,2)) AS inflow_php,
             CAST(coalesce(sum(debit_amount), 0) AS DECIMAL(18,2)) AS outflow_php, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(18,2)) AS net_change_php
      FROM bank_latest GROUP BY 1, 2)
