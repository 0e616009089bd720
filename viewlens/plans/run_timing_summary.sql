-- Wall-time statistics of distinct runs per job kind and parallelism.
WITH runs AS (
    SELECT DISTINCT run_id, ts_utc, job, month, parallelism, duration_s, rows_in, rows_out,
           CASE WHEN starts_with(job, 'monument_') THEN 'monument' ELSE job END AS kind
    FROM run_ledger
)
SELECT kind, parallelism, CAST(COUNT(*) AS BIGINT) AS runs,
       MIN(duration_s) AS min_s, MEDIAN(duration_s) AS median_s, AVG(duration_s) AS mean_s, MAX(duration_s) AS max_s
FROM runs
GROUP BY kind, parallelism
