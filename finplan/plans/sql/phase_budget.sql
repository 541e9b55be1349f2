-- phase_budget: reference result in DuckDB over the stored tables registered as views.
SELECT b.gl_account, b.cost_center, b.subsidiary, p.y AS fiscal_year, p.m AS fiscal_month,
       CAST(round(b.base * CASE WHEN p.m = 12 AND a.account_type = 'Revenue' THEN 1.3
                                WHEN p.m IN (3, 4, 11) THEN 1.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS phased_amount_php
FROM (SELECT gl_account, cost_center, subsidiary, min(budget_amount) AS base FROM budget_lines
      WHERE fiscal_year = 2025 AND fiscal_month = 1 AND version = 'v1.0' AND budget_amount IS NOT NULL GROUP BY 1, 2, 3) b
LEFT JOIN accounts a ON b.gl_account = a.gl_account_code
CROSS JOIN (SELECT CAST(y AS INTEGER) AS y, CAST(m AS INTEGER) AS m FROM range(2025, 2027) t(y), range(1, 13) u(m)) p
