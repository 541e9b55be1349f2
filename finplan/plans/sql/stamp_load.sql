-- stamp_load: reference result in DuckDB over the stored tables registered as views.
SELECT * EXCLUDE (_source, _loaded_at), 'EXCEL_UPLOAD' AS _source, TIMESTAMP '2027-01-05 06:00:00' AS _loaded_at FROM gl_adjustments
