-- stg_intercompany: reference result in DuckDB over the stored tables registered as views.
WITH stg_ic AS (
SELECT * EXCLUDE (_source) FROM ic_postings
WHERE intercompany_id IS NOT NULL AND from_subsidiary <> to_subsidiary
)
SELECT * FROM stg_ic
