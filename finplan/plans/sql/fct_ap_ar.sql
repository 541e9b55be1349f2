-- fct_ap_ar: reference result in DuckDB over the stored tables registered as views.
WITH stg_ap_ar AS (
SELECT invoice_id, doc_type, invoice_date, due_date, fiscal_year, fiscal_month, subsidiary, counterparty, amount_php,
       status, paid_date, CAST(coalesce(paid_date, DATE '2027-01-01') - invoice_date AS INTEGER) AS days_outstanding, _loaded_at
FROM invoices WHERE invoice_id IS NOT NULL
),
dim_subsidiary AS (
SELECT md5(subsidiary_code) AS subsidiary_key, subsidiary_code, subsidiary_name, industry, reporting_currency,
       coalesce(subsidiary_code = 'GROUP', false) AS is_group_entity, is_active
FROM cost_centers
QUALIFY row_number() OVER (PARTITION BY subsidiary_code ORDER BY cost_center_code) = 1
),
fct_ap_ar AS (
SELECT md5(i.invoice_id) AS ap_ar_key, i.invoice_id, i.doc_type,
       CASE WHEN i.invoice_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN i.invoice_date END AS invoice_date_key,
       i.fiscal_year, i.fiscal_month, s.subsidiary_key, i.counterparty, i.amount_php,
       CAST(CASE WHEN i.doc_type = 'AP' THEN -i.amount_php ELSE i.amount_php END AS DECIMAL(18,2)) AS signed_amount_php,
       i.status, i.due_date, i.paid_date, i.days_outstanding, i._loaded_at
FROM stg_ap_ar i LEFT JOIN dim_subsidiary s ON i.subsidiary = s.subsidiary_code
)
SELECT * FROM fct_ap_ar
