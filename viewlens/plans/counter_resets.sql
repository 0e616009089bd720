-- Consecutive samples of counter series where the value went down.
WITH selected AS (
    SELECT
        metric,
        metric || '{' || array_to_string(
            list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','
        ) || '}' AS series,
        labels['cluster'] AS cluster,
        labels['name'] AS name,
        ts,
        value
    FROM metric_samples
    WHERE ends_with(metric, '_total')
),
one AS (
    SELECT metric, series, cluster, name, ts, epoch_us(ts) AS us, MAX(value) AS v
    FROM selected
    WHERE value IS NOT NULL
    GROUP BY metric, series, cluster, name, ts
)
SELECT series, ts, previous, v AS value
FROM (SELECT series, ts, v, LAG(v) OVER (PARTITION BY series ORDER BY ts) AS previous FROM one)
WHERE v < previous
