-- One row per series and UTC hour: gauges condensed, counters with their growth.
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
),
one AS (
    SELECT metric, series, cluster, name, ts, epoch_us(ts) AS us, MAX(value) AS v
    FROM selected
    WHERE value IS NOT NULL
    GROUP BY metric, series, cluster, name, ts
),
paired AS (
    SELECT *, ends_with(metric, '_total') AS counter, LAG(v) OVER (PARTITION BY series ORDER BY ts) AS before FROM one
)
SELECT
    series,
    to_timestamp(us // 3600000000 * 3600) AS hour,
    COUNT(*) AS samples,
    arg_max(v, ts) AS last_value,
    MIN(v) FILTER (NOT counter) AS min_value,
    MAX(v) FILTER (NOT counter) AS max_value,
    AVG(v) FILTER (NOT counter) AS mean_value,
    SUM(CASE WHEN before IS NULL THEN 0 WHEN v >= before THEN v - before ELSE v END) FILTER (counter) AS increase
FROM paired
GROUP BY series, us // 3600000000
