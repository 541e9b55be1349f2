-- dim_employee: reference result in DuckDB over the stored tables registered as views.
WITH stg_roster AS (
SELECT * EXCLUDE (_source) FROM roster WHERE employee_id IS NOT NULL
),
dim_cost_center AS (
SELECT md5(coalesce(CAST(cost_center_code AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS cost_center_key, cost_center_code, cost_center_name,
       department, division, subsidiary_code, coalesce(cost_center_code = 'CC-SHARED-SVC', false) AS is_shared_service, is_active
FROM cost_centers
),
dim_subsidiary AS (
SELECT md5(subsidiary_code) AS subsidiary_key, subsidiary_code, subsidiary_name, industry, reporting_currency,
       coalesce(subsidiary_code = 'GROUP', false) AS is_group_entity, is_active
FROM cost_centers
QUALIFY row_number() OVER (PARTITION BY subsidiary_code ORDER BY cost_center_code) = 1
)
SELECT md5(r.employee_id) AS employee_key, r.employee_id, r.full_name, c.cost_center_key, s.subsidiary_key, r.job_level,
       r.monthly_base_php, CAST(r.monthly_base_php * 12 AS DECIMAL(18,2)) AS annualized_base_php, r.hire_date, r.termination_date,
       r.employment_status, coalesce(r.employment_status = 'ACTIVE', false) AS is_active
FROM stg_roster r
LEFT JOIN dim_cost_center c ON r.cost_center = c.cost_center_code
LEFT JOIN dim_subsidiary s ON r.subsidiary = s.subsidiary_code
