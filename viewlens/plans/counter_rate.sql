-- One-minute per-second rate of every counter series on the 10 s grid.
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
),
paired AS (
    SELECT *,
           LAG(us) OVER (PARTITION BY series ORDER BY ts) AS prev_us,
           LAG(v) OVER (PARTITION BY series ORDER BY ts) AS prev_v
    FROM one
),
rate_grid AS (
    SELECT series, cluster, name, us, v, prev_us, prev_v, unnest(generate_series(us + ((-us % 10000000) + 10000000) % 10000000, us + 60000000 - 1, 10000000)) AS t_us FROM paired
),
rates AS (
    SELECT series, cluster, name, t_us,
           SUM(CASE WHEN prev_us > t_us - 60000000
                    THEN CASE WHEN v >= prev_v THEN v - prev_v ELSE v END
                    ELSE 0 END) / ((MAX(us) - MIN(us)) / 1000000.0) AS rate
    FROM rate_grid
    GROUP BY series, cluster, name, t_us
    HAVING COUNT(*) >= 2
)
SELECT series, to_timestamp(0) + to_microseconds(t_us) AS t, rate FROM rates
