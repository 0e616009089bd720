-- Mean duration and speed-up against the lowest parallelism, per job kind.
WITH runs AS (
    SELECT DISTINCT run_id, ts_utc, job, month, parallelism, duration_s, rows_in, rows_out,
           CASE WHEN starts_with(job, 'monument_') THEN 'monument' ELSE job END AS kind
    FROM run_ledger
),
means AS (
    SELECT kind, parallelism, AVG(duration_s) AS mean_s FROM runs GROUP BY kind, parallelism
),
base AS (
    SELECT kind, arg_min(mean_s, parallelism) AS base_mean_s FROM means GROUP BY kind
)
SELECT m.kind, m.parallelism, m.mean_s, b.base_mean_s / m.mean_s AS speedup
FROM means m JOIN base b USING (kind)
