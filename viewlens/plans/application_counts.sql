-- Running and waiting applications per cluster master and 10 s instant.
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
    WHERE metric IN ('metrics_master_apps_Value', 'metrics_master_waitingApps_Value') AND labels['job'] = 'spark-master'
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
apps AS (
    SELECT cluster,
           CASE WHEN metric = 'metrics_master_apps_Value' THEN 'running' ELSE 'waiting' END AS state,
           to_timestamp(0) + to_microseconds(t_us) AS t, SUM(value) AS apps
    FROM gauge
    GROUP BY cluster, metric, t_us
)
SELECT cluster, state, t, apps FROM apps
