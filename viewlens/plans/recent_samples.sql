-- Samples of the 30 minutes up to the newest sample, with their series keys.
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
    WHERE ts >= (SELECT MAX(ts) FROM metric_samples) - INTERVAL 30 MINUTE AND ts <= (SELECT MAX(ts) FROM metric_samples)
)
SELECT metric, series, ts, value FROM selected
