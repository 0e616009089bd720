-- Latest live-worker count per cluster, red below one and green from one.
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
    WHERE metric = 'up' AND labels['job'] = 'spark-workers'
),
one AS (
    SELECT metric, series, cluster, name, ts, epoch_us(ts) AS us, MAX(value) AS v
    FROM selected
    WHERE value IS NOT NULL
    GROUP BY metric, series, cluster, name, ts
),
gauge_grid AS (
    SELECT metric, series, cluster, name, ts, v, unnest(generate_series(us + ((-us % 10000000) + 10000000) % 10000000, us + 60000000 - 1, 10000000)) AS t_us FROM one
),
gauge AS (
    SELECT metric, series, cluster, name, t_us, arg_max(v, ts) AS value
    FROM gauge_grid
    GROUP BY metric, series, cluster, name, t_us
),
live AS (
    SELECT cluster, to_timestamp(0) + to_microseconds(t_us) AS t, SUM(value) AS live FROM gauge GROUP BY cluster, t_us
)
SELECT cluster, MAX(t) AS t, arg_max(live, t) AS live,
       CASE WHEN arg_max(live, t) >= 1 THEN 'green' ELSE 'red' END AS status
FROM live
GROUP BY cluster
