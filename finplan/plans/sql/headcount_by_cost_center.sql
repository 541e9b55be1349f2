-- headcount_by_cost_center: reference result in DuckDB over the stored tables registered as views.
WITH stg_roster AS (
SELECT * EXCLUDE (_source) FROM roster WHERE employee_id IS NOT NULL
)
SELECT cost_center, subsidiary, count(*) FILTER (WHERE employment_status = 'ACTIVE') AS active_headcount,
       count(*) FILTER (WHERE employment_status = 'TERMINATED') AS terminated_headcount,
       count(*) FILTER (WHERE employment_status IS NULL OR employment_status NOT IN ('ACTIVE', 'TERMINATED')) AS other_status_count,
       CAST(coalesce(sum(monthly_base_php) FILTER (WHERE employment_status = 'ACTIVE'), 0) AS DECIMAL(18,2)) AS active_monthly_base_php
FROM (SELECT DISTINCT * FROM stg_roster) GROUP BY 1, 2
