-- fct_intercompany: reference result in DuckDB over the stored tables registered as views.
WITH stg_ic AS (
SELECT * EXCLUDE (_source) FROM ic_postings
WHERE intercompany_id IS NOT NULL AND from_subsidiary <> to_subsidiary
),
dim_subsidiary AS (
SELECT md5(subsidiary_code) AS subsidiary_key, subsidiary_code, subsidiary_name, industry, reporting_currency,
       coalesce(subsidiary_code = 'GROUP', false) AS is_group_entity, is_active
FROM cost_centers
QUALIFY row_number() OVER (PARTITION BY subsidiary_code ORDER BY cost_center_code) = 1
),
fct_ic AS (
SELECT i.intercompany_id, CASE WHEN i.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN i.posting_date END AS date_key,
       CASE WHEN i.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(year(i.posting_date) AS INTEGER) END AS fiscal_year,
       CASE WHEN i.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(month(i.posting_date) AS INTEGER) END AS fiscal_month,
       f.subsidiary_key AS from_subsidiary_key, t.subsidiary_key AS to_subsidiary_key, i.ic_type, i.amount_php, i._loaded_at
FROM stg_ic i
LEFT JOIN dim_subsidiary f ON i.from_subsidiary = f.subsidiary_code
LEFT JOIN dim_subsidiary t ON i.to_subsidiary = t.subsidiary_code
)
SELECT * FROM fct_ic
