-- check_accepted_values: reference result in DuckDB over the stored tables registered as views.
SELECT 'gl_lines' AS table_name, 'entry_type' AS column_name, count(*) FILTER (WHERE entry_type IS NOT NULL AND entry_type NOT IN ('ACTUAL', 'ACCRUAL', 'REVERSAL', 'RECLASSIFICATION')) AS failures FROM gl_lines
UNION ALL
SELECT 'gl_adjustments' AS table_name, 'adjustment_type' AS column_name, count(*) FILTER (WHERE adjustment_type IS NOT NULL AND adjustment_type NOT IN ('ACCRUAL', 'REVERSAL', 'RECLASSIFICATION', 'CORRECTION')) AS failures FROM gl_adjustments
UNION ALL
SELECT 'forecast_lines' AS table_name, 'version' AS column_name, count(*) FILTER (WHERE version IS NOT NULL AND version NOT IN ('RF1', 'RF2', 'RF3')) AS failures FROM forecast_lines
UNION ALL
SELECT 'bank_txns' AS table_name, 'cf_category' AS column_name, count(*) FILTER (WHERE cf_category IS NOT NULL AND cf_category NOT IN ('Operating', 'Investing', 'Financing')) AS failures FROM bank_txns
UNION ALL
SELECT 'invoices' AS table_name, 'doc_type' AS column_name, count(*) FILTER (WHERE doc_type IS NOT NULL AND doc_type NOT IN ('AP', 'AR')) AS failures FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('OPEN', 'PAID', 'OVERDUE')) AS failures FROM invoices
UNION ALL
SELECT 'ic_postings' AS table_name, 'ic_type' AS column_name, count(*) FILTER (WHERE ic_type IS NOT NULL AND ic_type NOT IN ('SHARED_SERVICE_CHARGE', 'INTERCOMPANY_LOAN', 'MGMT_FEE')) AS failures FROM ic_postings
UNION ALL
SELECT 'roster' AS table_name, 'employment_status' AS column_name, count(*) FILTER (WHERE employment_status IS NOT NULL AND employment_status NOT IN ('ACTIVE', 'TERMINATED')) AS failures FROM roster
