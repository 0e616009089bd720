-- Maximum, mean and point count of each CPU, memory and network panel line.
WITH cpu_sel AS (
    SELECT metric, metric || '{' || array_to_string(
            list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','
        ) || '}' AS series, labels['cluster'] AS cluster, labels['name'] AS name, ts, value
    FROM metric_samples
    WHERE metric = 'container_cpu_usage_seconds_total' AND regexp_full_match(labels['name'], 'spark-.*')
),
mem_sel AS (
    SELECT metric, metric || '{' || array_to_string(
            list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','
        ) || '}' AS series, labels['cluster'] AS cluster, labels['name'] AS name, ts, value
    FROM metric_samples
    WHERE metric = 'container_memory_working_set_bytes' AND regexp_full_match(labels['name'], 'spark-.*')
),
net_sel AS (
    SELECT metric, metric || '{' || array_to_string(
            list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','
        ) || '}' AS series, labels['cluster'] AS cluster, labels['name'] AS name, ts, value
    FROM metric_samples
    WHERE metric IN ('container_network_receive_bytes_total', 'container_network_transmit_bytes_total')
      AND regexp_full_match(labels['name'], 'spark-worker.*')
),
counters AS (
    SELECT * FROM cpu_sel UNION ALL SELECT * FROM net_sel
),
c_one AS (
    SELECT metric, series, cluster, name, ts, epoch_us(ts) AS us, MAX(value) AS v
    FROM counters WHERE value IS NOT NULL GROUP BY metric, series, cluster, name, ts
),
c_paired AS (
    SELECT *, LAG(us) OVER (PARTITION BY series ORDER BY ts) AS prev_us, LAG(v) OVER (PARTITION BY series ORDER BY ts) AS prev_v
    FROM c_one
),
c_grid AS (
    SELECT metric, series, cluster, name, us, v, prev_us, prev_v, unnest(generate_series(us + ((-us % 10000000) + 10000000) % 10000000, us + 60000000 - 1, 10000000)) AS t_us FROM c_paired
),
rates AS (
    SELECT metric, series, cluster, name, t_us,
           SUM(CASE WHEN prev_us > t_us - 60000000 THEN CASE WHEN v >= prev_v THEN v - prev_v ELSE v END ELSE 0 END)
               / ((MAX(us) - MIN(us)) / 1000000.0) AS rate
    FROM c_grid GROUP BY metric, series, cluster, name, t_us HAVING COUNT(*) >= 2
),
m_one AS (
    SELECT series, cluster, name, ts, epoch_us(ts) AS us, MAX(value) AS v
    FROM mem_sel WHERE value IS NOT NULL GROUP BY series, cluster, name, ts
),
m_grid AS (
    SELECT series, cluster, name, ts, v, unnest(generate_series(us + ((-us % 10000000) + 10000000) % 10000000, us + 60000000 - 1, 10000000)) AS t_us FROM m_one
),
m_gauge AS (
    SELECT series, cluster, name, t_us, arg_max(v, ts) AS value FROM m_grid GROUP BY series, cluster, name, t_us
),
lines AS (
    SELECT 'cpu' AS panel, cluster, name, '' AS direction, t_us, SUM(rate) AS v
    FROM rates WHERE metric = 'container_cpu_usage_seconds_total' GROUP BY cluster, name, t_us
    UNION ALL
    SELECT 'memory', cluster, name, '', t_us, SUM(value) FROM m_gauge GROUP BY cluster, name, t_us
    UNION ALL
    SELECT 'network', cluster, name, 'received', t_us, SUM(rate)
    FROM rates WHERE metric = 'container_network_receive_bytes_total' GROUP BY cluster, name, t_us
    UNION ALL
    SELECT 'network', cluster, name, 'sent', t_us, CASE WHEN SUM(rate) = 0 THEN 0.0 ELSE -SUM(rate) END
    FROM rates WHERE metric = 'container_network_transmit_bytes_total' GROUP BY cluster, name, t_us
)
SELECT panel, cluster, name, direction, MAX(v) AS max_value, AVG(v) AS mean_value, CAST(COUNT(*) AS BIGINT) AS points
FROM lines
GROUP BY panel, cluster, name, direction
