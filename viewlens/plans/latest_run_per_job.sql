-- The newest ledger record of each job, ties to the greater parallelism.
SELECT job, run_id, ts_utc, month, parallelism, duration_s, rows_in, rows_out
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY job ORDER BY ts_utc DESC, parallelism DESC) AS rn
    FROM run_ledger
)
WHERE rn = 1
