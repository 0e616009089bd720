-- French titles whose first dated fact of month 2025-03 falls on each day, with their views that day.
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
daily AS (
    SELECT page, date, SUM(views) AS views
    FROM facts
    WHERE month_dir = '2025-03' AND project IN ('fr', 'fr.m') AND date IS NOT NULL
    GROUP BY page, date
),
firsts AS (
    SELECT page, MIN(date) AS date FROM daily GROUP BY page
)
SELECT f.date, CAST(COUNT(*) AS BIGINT) AS new_titles, CAST(SUM(d.views) AS BIGINT) AS new_title_views
FROM firsts f JOIN daily d ON d.page = f.page AND d.date = f.date
GROUP BY f.date
