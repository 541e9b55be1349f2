-- stg_employee_roster: reference result in DuckDB over the stored tables registered as views.
WITH stg_roster AS (
SELECT * EXCLUDE (_source) FROM roster WHERE employee_id IS NOT NULL
)
SELECT * FROM stg_roster
