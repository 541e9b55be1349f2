-- stg_bank_statements: reference result in DuckDB over the stored tables registered as views.
WITH stg_bank AS (
SELECT * EXCLUDE (_source) FROM bank_txns WHERE bank_ref IS NOT NULL AND txn_date IS NOT NULL
)
SELECT * FROM stg_bank
