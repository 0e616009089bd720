-- Verdict of each health snapshot: missing services, worker reconciliation and capacity.
WITH containers AS (
    SELECT DISTINCT snapshot_id, name FROM snapshot_containers
),
targets AS (
    SELECT DISTINCT ON (snapshot_id, scrape_url) snapshot_id, scrape_url, job, health FROM snapshot_targets
),
workers AS (
    SELECT DISTINCT ON (snapshot_id, worker_id) snapshot_id, worker_id, state, cores FROM snapshot_workers
),
wanted AS (
    SELECT snapshot_id,
           unnest(['spark-master', 'spark-history', 'prometheus', 'grafana', 'cadvisor']) AS service
    FROM health_snapshots
),
absent AS (
    SELECT w.snapshot_id, w.service
    FROM wanted w
    WHERE NOT EXISTS (
        SELECT 1 FROM containers c WHERE c.snapshot_id = w.snapshot_id AND c.name = w.service
    )
),
checks AS (
    SELECT
        s.snapshot_id, s.cluster, s.taken_at, s.containers_ok, s.targets_ok, s.master_ok,
        CASE WHEN s.containers_ok THEN
            COALESCE((SELECT list(a.service ORDER BY a.service) FROM absent a WHERE a.snapshot_id = s.snapshot_id), []::VARCHAR[])
        END AS missing_services,
        CASE WHEN s.containers_ok THEN
            (SELECT CAST(COUNT(*) AS BIGINT) FROM containers c WHERE c.snapshot_id = s.snapshot_id AND starts_with(c.name, 'spark-worker'))
        END AS worker_containers,
        CASE WHEN s.targets_ok THEN
            (SELECT CAST(COUNT(*) AS BIGINT) FROM targets t WHERE t.snapshot_id = s.snapshot_id AND t.job = 'spark-workers' AND t.health = 'up')
        END AS up_worker_targets,
        CASE WHEN s.master_ok THEN
            (SELECT CAST(COUNT(*) AS BIGINT) FROM workers w WHERE w.snapshot_id = s.snapshot_id AND w.state = 'ALIVE')
        END AS alive_workers,
        CASE WHEN s.master_ok THEN
            (SELECT CAST(COALESCE(SUM(COALESCE(w.cores, 0)), 0) AS BIGINT) FROM workers w WHERE w.snapshot_id = s.snapshot_id AND w.state = 'ALIVE')
        END AS alive_cores,
        s.active_apps
    FROM health_snapshots s
),
verdicts AS (
    SELECT *,
           worker_containers <> up_worker_targets AS worker_mismatch,
           COALESCE(containers_ok AND targets_ok AND master_ok AND len(missing_services) = 0 AND alive_workers >= 1, false) AS healthy
    FROM checks
)
SELECT snapshot_id, cluster, taken_at, missing_services, worker_containers, up_worker_targets, worker_mismatch,
       alive_workers, alive_cores, active_apps, healthy
FROM verdicts
