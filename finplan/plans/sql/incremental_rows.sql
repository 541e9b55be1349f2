-- incremental_rows: reference result in DuckDB over the stored tables registered as views.
SELECT * FROM gl_lines
WHERE (SELECT max(_loaded_at) FROM gl_lines WHERE _loaded_at <= TIMESTAMP '2026-01-01 00:00:00') IS NULL
   OR _loaded_at > (SELECT max(_loaded_at) FROM gl_lines WHERE _loaded_at <= TIMESTAMP '2026-01-01 00:00:00')
