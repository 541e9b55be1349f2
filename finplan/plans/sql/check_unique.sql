-- check_unique: reference result in DuckDB over the stored tables registered as views.
SELECT 'bank_txns' AS table_name, 'bank_ref' AS column_name, (SELECT count(*) FROM (SELECT bank_ref FROM bank_txns WHERE bank_ref IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, (SELECT count(*) FROM (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'ic_postings' AS table_name, 'intercompany_id' AS column_name, (SELECT count(*) FROM (SELECT intercompany_id FROM ic_postings WHERE intercompany_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'roster' AS table_name, 'employee_id' AS column_name, (SELECT count(*) FROM (SELECT employee_id FROM roster WHERE employee_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'gl_adjustments' AS table_name, 'adjustment_id' AS column_name, (SELECT count(*) FROM (SELECT adjustment_id FROM gl_adjustments WHERE adjustment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
