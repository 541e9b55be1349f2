-- sync_columns: reference result in DuckDB over the stored tables registered as views.
SELECT journal_id, CAST(journal_line AS BIGINT) AS journal_line, entry_type, posting_date, fiscal_year, fiscal_month, period_name,
       gl_account, account_name, account_type, pnl_line, cost_center, subsidiary, debit_amount, credit_amount, net_amount,
       currency, exchange_rate, amount_php, approved_by, source_doc, _source, _loaded_at, CAST(NULL AS VARCHAR) AS reviewer
FROM gl_lines
