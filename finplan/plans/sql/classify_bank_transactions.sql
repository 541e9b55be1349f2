-- classify_bank_transactions: reference result in DuckDB over the stored tables registered as views.
SELECT bank_ref, bank_account, account_type,
       CAST(CASE WHEN credit_amount > 0 THEN 0 ELSE coalesce(credit_amount, 0) + coalesce(debit_amount, 0) END AS DECIMAL(18,2)) AS debit_amount,
       CAST(CASE WHEN credit_amount > 0 THEN coalesce(credit_amount, 0) + coalesce(debit_amount, 0) ELSE 0 END AS DECIMAL(18,2)) AS credit_amount,
       CAST(CASE WHEN credit_amount > 0 THEN 1 ELSE -1 END * (coalesce(credit_amount, 0) + coalesce(debit_amount, 0)) AS DECIMAL(18,2)) AS net_amount,
       CASE WHEN account_type IN ('OPERATING', 'PAYROLL') THEN 'Operating' ELSE 'Financing' END AS cf_category
FROM bank_txns
