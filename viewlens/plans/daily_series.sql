-- Daily desktop plus mobile views of the exact title 'Tour_Vellandre' in month 2025-03.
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
)
SELECT date, CAST(SUM(views) AS BIGINT) AS views
FROM facts
WHERE month_dir = '2025-03' AND project IN ('fr', 'fr.m') AND page = 'Tour_Vellandre'
GROUP BY date
ORDER BY date ASC NULLS FIRST
