-- stg_manual_adjustments: reference result in DuckDB over the stored tables registered as views.
SELECT * EXCLUDE (_source) FROM gl_adjustments
WHERE adjustment_id IS NOT NULL AND adjustment_type IN ('ACCRUAL', 'REVERSAL', 'RECLASSIFICATION', 'CORRECTION')
