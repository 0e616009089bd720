-- Samples of container_cpu_usage_seconds_total whose name label fully matches spark-.*.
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
    WHERE metric = 'container_cpu_usage_seconds_total' AND regexp_full_match(labels['name'], 'spark-.*')
)
SELECT series, cluster, name, ts, value FROM selected
