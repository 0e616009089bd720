-- Last non-null value of every series (greatest value among repeats at that instant).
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
)
SELECT series, ts, value
FROM (
    SELECT series, ts, value, ROW_NUMBER() OVER (PARTITION BY series ORDER BY ts DESC, value DESC) AS rn
    FROM selected
    WHERE value IS NOT NULL
)
WHERE rn = 1
