-- Distinct runs more than 5 times slower than the median of their job kind and parallelism.
WITH runs AS (
    SELECT DISTINCT run_id, ts_utc, job, month, parallelism, duration_s, rows_in, rows_out,
           CASE WHEN starts_with(job, 'monument_') THEN 'monument' ELSE job END AS kind
    FROM run_ledger
),
medians AS (
    SELECT kind, parallelism, MEDIAN(duration_s) AS median_s FROM runs GROUP BY kind, parallelism
)
SELECT r.run_id, r.job, r.kind, r.parallelism, r.duration_s, m.median_s, r.duration_s / m.median_s AS ratio
FROM runs r JOIN medians m USING (kind, parallelism)
WHERE r.duration_s > 5 * m.median_s
