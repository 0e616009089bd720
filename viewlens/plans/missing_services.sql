-- Required services absent from each snapshot whose container list answered.
WITH wanted AS (
    SELECT snapshot_id,
           unnest(['spark-master', 'spark-history', 'prometheus', 'grafana', 'cadvisor']) AS service
    FROM health_snapshots
    WHERE containers_ok
)
SELECT w.snapshot_id, w.service
FROM wanted w
WHERE NOT EXISTS (
    SELECT 1 FROM snapshot_containers c WHERE c.snapshot_id = w.snapshot_id AND c.name = w.service
)
