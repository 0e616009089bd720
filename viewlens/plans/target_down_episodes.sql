-- Maximal runs of consecutive scrapes in which a target reported up = 0, per series.
WITH scrapes AS (
    SELECT
        metric || '{' || array_to_string(
            list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || e.value || '"'), ','
        ) || '}' AS series,
        ts,
        any_value(labels) AS labels,
        MAX(value) AS value
    FROM metric_samples
    WHERE metric = 'up' AND value IS NOT NULL
    GROUP BY series, ts
),
ordered AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY series ORDER BY ts) AS rn,
           ROW_NUMBER() OVER (PARTITION BY series, value = 0 ORDER BY ts) AS rn_state,
           LEAD(ts) OVER (PARTITION BY series ORDER BY ts) AS next_ts
    FROM scrapes
)
SELECT series,
       any_value(labels)['cluster'] AS cluster,
       any_value(labels)['job'] AS job,
       any_value(labels)['instance'] AS instance,
       MIN(ts) AS start_ts,
       MAX(ts) AS end_ts,
       CAST(COUNT(*) AS BIGINT) AS samples,
       arg_max(next_ts, ts) AS recovered_at
FROM ordered
WHERE value = 0
GROUP BY series, rn - rn_state
