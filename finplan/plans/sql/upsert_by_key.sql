-- upsert_by_key: reference result in DuckDB over the stored tables registered as views.
WITH t AS (SELECT * FROM gl_lines WHERE journal_id IS NOT NULL AND _loaded_at < TIMESTAMP '2026-01-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY journal_id ORDER BY _loaded_at DESC, journal_line DESC NULLS LAST, entry_type DESC NULLS LAST, posting_date DESC NULLS LAST, fiscal_year DESC NULLS LAST, fiscal_month DESC NULLS LAST, period_name DESC NULLS LAST, gl_account DESC NULLS LAST, account_name DESC NULLS LAST, account_type DESC NULLS LAST, pnl_line DESC NULLS LAST, cost_center DESC NULLS LAST, subsidiary DESC NULLS LAST, debit_amount DESC NULLS LAST, credit_amount DESC NULLS LAST, net_amount DESC NULLS LAST, currency DESC NULLS LAST, exchange_rate DESC NULLS LAST, amount_php DESC NULLS LAST, description DESC NULLS LAST, approved_by DESC NULLS LAST, source_doc DESC NULLS LAST, _source DESC NULLS LAST) = 1),
     b AS (SELECT * FROM gl_lines WHERE journal_id IS NOT NULL AND _loaded_at >= TIMESTAMP '2026-01-01 00:00:00'
             AND _loaded_at < TIMESTAMP '2026-02-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY journal_id ORDER BY _loaded_at DESC, journal_line DESC NULLS LAST, entry_type DESC NULLS LAST, posting_date DESC NULLS LAST, fiscal_year DESC NULLS LAST, fiscal_month DESC NULLS LAST, period_name DESC NULLS LAST, gl_account DESC NULLS LAST, account_name DESC NULLS LAST, account_type DESC NULLS LAST, pnl_line DESC NULLS LAST, cost_center DESC NULLS LAST, subsidiary DESC NULLS LAST, debit_amount DESC NULLS LAST, credit_amount DESC NULLS LAST, net_amount DESC NULLS LAST, currency DESC NULLS LAST, exchange_rate DESC NULLS LAST, amount_php DESC NULLS LAST, description DESC NULLS LAST, approved_by DESC NULLS LAST, source_doc DESC NULLS LAST, _source DESC NULLS LAST) = 1)
SELECT * FROM t WHERE journal_id NOT IN (SELECT journal_id FROM b)
UNION ALL SELECT * FROM b
