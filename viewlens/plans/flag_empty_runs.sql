-- Every ledger record with a flag for runs that wrote no result row.
SELECT run_id, ts_utc, job, month, parallelism, rows_out, rows_out = 0 AS empty_result
FROM run_ledger
