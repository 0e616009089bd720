-- Input rows per second of distinct runs that counted their input, per job kind and parallelism.
WITH runs AS (
    SELECT DISTINCT run_id, ts_utc, job, month, parallelism, duration_s, rows_in, rows_out,
           CASE WHEN starts_with(job, 'monument_') THEN 'monument' ELSE job END AS kind
    FROM run_ledger
)
SELECT kind, parallelism, CAST(COUNT(*) AS BIGINT) AS runs, CAST(SUM(rows_in) AS BIGINT) AS rows_in,
       SUM(duration_s) AS seconds, SUM(rows_in) / SUM(duration_s) AS rows_per_s
FROM runs
WHERE rows_in >= 0 AND duration_s > 0
GROUP BY kind, parallelism
