-- bank_running_balance: reference result in DuckDB over the stored tables registered as views.
WITH stg_bank AS (
SELECT * EXCLUDE (_source) FROM bank_txns WHERE bank_ref IS NOT NULL AND txn_date IS NOT NULL
)
SELECT bank_ref, bank_account, txn_date, net_amount,
       CAST(sum(coalesce(net_amount, 0)) OVER (PARTITION BY bank_account ORDER BY txn_date, bank_ref) AS DECIMAL(18,2)) AS running_balance_php
FROM stg_bank
