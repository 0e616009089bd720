-- Busiest hour of day of each French title of month 2025-03, ties to the earliest hour.
WITH lines_parsed AS (
    SELECT
        month_dir,
        file_name,
        landed_at,
        value,
        tok,
        tok[1] AS project,
        tok[2] AS page,
        CASE WHEN regexp_full_match(tok[3], '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(regexp_extract(tok[3], '^(-?[0-9]+)', 1) AS BIGINT) END AS views,
        try_strptime(date_digits, '%Y%m%d')::DATE AS date,
        CASE WHEN try_strptime(date_digits, '%Y%m%d') IS NOT NULL AND hour_digits <> ''
             THEN CAST(hour_digits AS INTEGER) END AS hour
    FROM (
        SELECT
            *,
            string_split(value, ' ') AS tok,
            regexp_extract(file_name, 'pageviews-([0-9]{8})-(?:([0-9]{2})0000)?', 1) AS date_digits,
            regexp_extract(file_name, 'pageviews-([0-9]{8})-(?:([0-9]{2})0000)?', 2) AS hour_digits
        FROM dump_lines
    )
),
facts AS (
    SELECT month_dir, file_name, project, page, views, date, hour, value
    FROM lines_parsed
    WHERE views IS NOT NULL
),
per_hour AS (
    SELECT page, hour, SUM(views) AS views
    FROM facts
    WHERE month_dir = '2025-03' AND project IN ('fr', 'fr.m') AND hour IS NOT NULL
    GROUP BY page, hour
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY page ORDER BY views DESC, hour ASC) AS rn,
           SUM(views) OVER (PARTITION BY page) AS total
    FROM per_hour
)
SELECT page, CAST(hour AS INTEGER) AS peak_hour, CAST(views AS BIGINT) AS peak_views, CAST(total AS BIGINT) AS total
FROM ranked
WHERE rn = 1
