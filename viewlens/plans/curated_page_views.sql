-- Hourly views per site and title, from the first landed copy of each dump file.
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
    SELECT month_dir, file_name, landed_at, project, page, views, date, hour, value
    FROM lines_parsed
    WHERE views IS NOT NULL
),
copies AS (
    SELECT file_name, month_dir, MIN(landed_at) AS first_landed FROM dump_lines GROUP BY file_name, month_dir
),
counted AS (
    SELECT file_name, month_dir
    FROM copies
    QUALIFY ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY first_landed, month_dir) = 1
)
SELECT project, page, date, hour, CAST(SUM(views) AS BIGINT) AS views, COUNT(*) AS facts
FROM facts SEMI JOIN counted USING (file_name, month_dir)
GROUP BY project, page, date, hour
