-- ap_ar_ageing: reference result in DuckDB over the stored tables registered as views.
WITH stg_ap_ar AS (
SELECT invoice_id, doc_type, invoice_date, due_date, fiscal_year, fiscal_month, subsidiary, counterparty, amount_php,
       status, paid_date, CAST(coalesce(paid_date, DATE '2027-01-01') - invoice_date AS INTEGER) AS days_outstanding, _loaded_at
FROM invoices WHERE invoice_id IS NOT NULL
),
invoice_latest AS (
SELECT * FROM stg_ap_ar QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _loaded_at DESC, doc_type DESC NULLS LAST,
  invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, fiscal_year DESC NULLS LAST, fiscal_month DESC NULLS LAST,
  subsidiary DESC NULLS LAST, counterparty DESC NULLS LAST, amount_php DESC NULLS LAST, status DESC NULLS LAST,
  paid_date DESC NULLS LAST, days_outstanding DESC NULLS LAST) = 1
)
SELECT subsidiary, doc_type,
       CASE WHEN due_date IS NULL THEN 'unknown' WHEN DATE '2027-01-01' - due_date <= 0 THEN 'current'
            WHEN DATE '2027-01-01' - due_date <= 30 THEN '1-30' WHEN DATE '2027-01-01' - due_date <= 60 THEN '31-60'
            WHEN DATE '2027-01-01' - due_date <= 90 THEN '61-90' ELSE 'over_90' END AS ageing_bucket,
       count(*) AS invoice_count, CAST(sum(amount_php) AS DECIMAL(18,2)) AS amount_php
FROM invoice_latest WHERE status IS DISTINCT FROM 'PAID' GROUP BY 1, 2, 3
