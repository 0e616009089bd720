-- Consecutive scrapes of a series more than 20 seconds apart.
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
    WHERE true
),
scrapes AS (SELECT DISTINCT series, ts FROM selected)
SELECT series, gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(gap_start)) / 1000000.0 AS gap_s
FROM (SELECT series, ts, LAG(ts) OVER (PARTITION BY series ORDER BY ts) AS gap_start FROM scrapes)
WHERE epoch_us(ts) - epoch_us(gap_start) > 20000000
