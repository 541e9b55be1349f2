-- check_not_null: reference result in DuckDB over the stored tables registered as views.
SELECT 'gl_lines' AS table_name, 'journal_id' AS column_name, count(*) FILTER (WHERE journal_id IS NULL) AS failures FROM gl_lines
UNION ALL
SELECT 'gl_lines' AS table_name, 'journal_line' AS column_name, count(*) FILTER (WHERE journal_line IS NULL) AS failures FROM gl_lines
UNION ALL
SELECT 'gl_lines' AS table_name, 'entry_type' AS column_name, count(*) FILTER (WHERE entry_type IS NULL) AS failures FROM gl_lines
UNION ALL
SELECT 'gl_lines' AS table_name, 'posting_date' AS column_name, count(*) FILTER (WHERE posting_date IS NULL) AS failures FROM gl_lines
UNION ALL
SELECT 'gl_lines' AS table_name, 'fiscal_year' AS column_name, count(*) FILTER (WHERE fiscal_year IS NULL) AS failures FROM gl_lines
UNION ALL
SELECT 'gl_lines' AS table_name, 'fiscal_month' AS column_name, count(*) FILTER (WHERE fiscal_month IS NULL) AS failures FROM gl_lines
UNION ALL
SELECT 'gl_lines' AS table_name, 'gl_account' AS column_name, count(*) FILTER (WHERE gl_account IS NULL) AS failures FROM gl_lines
UNION ALL
SELECT 'gl_lines' AS table_name, 'cost_center' AS column_name, count(*) FILTER (WHERE cost_center IS NULL) AS failures FROM gl_lines
UNION ALL
SELECT 'gl_lines' AS table_name, 'subsidiary' AS column_name, count(*) FILTER (WHERE subsidiary IS NULL) AS failures FROM gl_lines
