-- incremental_intercompany_load: reference result in DuckDB over the stored tables registered as views.
WITH stg_ic AS (
SELECT * EXCLUDE (_source) FROM ic_postings
WHERE intercompany_id IS NOT NULL AND from_subsidiary <> to_subsidiary
),
ic_latest_stg AS (
SELECT * FROM (SELECT * FROM stg_ic s
               WHERE s.intercompany_id IS NOT NULL
                 AND s._loaded_at NOT IN (
                     SELECT _loaded_at FROM (SELECT _loaded_at, intercompany_id, count(DISTINCT row(s2.intercompany_id, s2._loaded_at, s2.posting_date, s2.fiscal_year, s2.fiscal_month, s2.from_subsidiary, s2.to_subsidiary, s2.ic_type, s2.amount_php, s2.description)) AS n
                                            FROM stg_ic s2 WHERE s2.intercompany_id IS NOT NULL GROUP BY 1, 2) WHERE n > 1)
               QUALIFY row_number() OVER (PARTITION BY s.intercompany_id ORDER BY s._loaded_at DESC, posting_date DESC NULLS LAST, fiscal_year DESC NULLS LAST, fiscal_month DESC NULLS LAST, from_subsidiary DESC NULLS LAST, to_subsidiary DESC NULLS LAST, ic_type DESC NULLS LAST, amount_php DESC NULLS LAST, description DESC NULLS LAST) = 1)
),
dim_subsidiary AS (
SELECT md5(subsidiary_code) AS subsidiary_key, subsidiary_code, subsidiary_name, industry, reporting_currency,
       coalesce(subsidiary_code = 'GROUP', false) AS is_group_entity, is_active
FROM cost_centers
QUALIFY row_number() OVER (PARTITION BY subsidiary_code ORDER BY cost_center_code) = 1
),
fct_ic_latest AS (
SELECT i.intercompany_id, CASE WHEN i.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN i.posting_date END AS date_key,
       CASE WHEN i.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(year(i.posting_date) AS INTEGER) END AS fiscal_year,
       CASE WHEN i.posting_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' THEN CAST(month(i.posting_date) AS INTEGER) END AS fiscal_month,
       f.subsidiary_key AS from_subsidiary_key, t.subsidiary_key AS to_subsidiary_key, i.ic_type, i.amount_php, i._loaded_at
FROM ic_latest_stg i
LEFT JOIN dim_subsidiary f ON i.from_subsidiary = f.subsidiary_code
LEFT JOIN dim_subsidiary t ON i.to_subsidiary = t.subsidiary_code
)
SELECT * FROM fct_ic_latest
