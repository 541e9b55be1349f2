-- stg_ap_ar: reference result in DuckDB over the stored tables registered as views.
WITH stg_ap_ar AS (
SELECT invoice_id, doc_type, invoice_date, due_date, fiscal_year, fiscal_month, subsidiary, counterparty, amount_php,
       status, paid_date, CAST(coalesce(paid_date, DATE '2027-01-01') - invoice_date AS INTEGER) AS days_outstanding, _loaded_at
FROM invoices WHERE invoice_id IS NOT NULL
)
SELECT * FROM stg_ap_ar
