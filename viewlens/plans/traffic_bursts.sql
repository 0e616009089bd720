-- The 100 French articles of month 2025-03 whose best hour stands out most from their hourly mean.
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
articles AS (
    SELECT *
    FROM facts
    WHERE project IN ('fr', 'fr.m')
      AND page NOT IN ('-', 'Accueil', 'Main_Page', 'Wikipédia:Accueil_principal')
      AND NOT (starts_with(page, 'Aide:')
        OR starts_with(page, 'Category:')
        OR starts_with(page, 'Catégorie:')
        OR starts_with(page, 'Discussion:')
        OR starts_with(page, 'Discussion_')
        OR starts_with(page, 'Fichier:')
        OR starts_with(page, 'File:')
        OR starts_with(page, 'Help:')
        OR starts_with(page, 'MediaWiki:')
        OR starts_with(page, 'Module:')
        OR starts_with(page, 'Modèle:')
        OR starts_with(page, 'Portail:')
        OR starts_with(page, 'Portal:')
        OR starts_with(page, 'Project:')
        OR starts_with(page, 'Projet:')
        OR starts_with(page, 'Référence:')
        OR starts_with(page, 'Special:')
        OR starts_with(page, 'Spécial:')
        OR starts_with(page, 'Sujet:')
        OR starts_with(page, 'Template:')
        OR starts_with(page, 'User:')
        OR starts_with(page, 'Utilisateur:')
        OR starts_with(page, 'Wikipedia:')
        OR starts_with(page, 'Wikipédia:'))
),
hourly AS (
    SELECT page, date, hour, SUM(views) AS v
    FROM articles
    WHERE month_dir = '2025-03' AND date IS NOT NULL AND hour IS NOT NULL
    GROUP BY page, date, hour
),
hours AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT date, hour FROM hourly)),
ranked AS (
    SELECT page, date, hour, v, SUM(v) OVER (PARTITION BY page) / CAST((SELECT n FROM hours) AS DOUBLE) AS mean_views,
           ROW_NUMBER() OVER (PARTITION BY page ORDER BY v DESC, date, hour) AS place
    FROM hourly
)
SELECT page, date, hour, CAST(v AS BIGINT) AS views, mean_views, (v - mean_views) / sqrt(mean_views) AS surprise
FROM ranked
WHERE place = 1 AND mean_views > 0
ORDER BY surprise DESC, page
LIMIT 100
