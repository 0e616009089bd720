-- Share of distinct scrapes each target reported up, per cluster, job and instance.
WITH scrapes AS (
    SELECT
        metric || '{' || array_to_string(
            list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','
        ) || '}' AS series,
        ts,
        any_value(labels['cluster']) AS cluster,
        any_value(labels['job']) AS job,
        any_value(labels['instance']) AS instance,
        MAX(value) AS value
    FROM metric_samples
    WHERE metric = 'up' AND value IS NOT NULL
    GROUP BY series, ts
)
SELECT cluster, job, instance,
       CAST(COUNT(*) AS BIGINT) AS samples,
       CAST(COUNT(*) FILTER (WHERE value = 1) AS BIGINT) AS up_samples,
       CAST(COUNT(*) FILTER (WHERE value = 1) AS DOUBLE) / COUNT(*) AS availability,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM scrapes
GROUP BY cluster, job, instance
