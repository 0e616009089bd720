-- Day-over-day views of ranked French articles in month 2025-03.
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
daily AS (
    SELECT page, date, SUM(views) AS views
    FROM articles
    WHERE month_dir = '2025-03' AND date IS NOT NULL
    GROUP BY page, date
),
last_day AS (SELECT MAX(date) AS d FROM daily),
days AS (
    SELECT page, date FROM daily
    UNION
    SELECT page, date + 1 FROM daily WHERE date + 1 <= (SELECT d FROM last_day)
)
SELECT g.page, g.date,
       CAST(COALESCE(cur.views, 0) AS BIGINT) AS views,
       CAST(COALESCE(prev.views, 0) AS BIGINT) AS previous,
       CAST(COALESCE(cur.views, 0) - COALESCE(prev.views, 0) AS BIGINT) AS change
FROM days g
LEFT JOIN daily cur ON cur.page = g.page AND cur.date = g.date
LEFT JOIN daily prev ON prev.page = g.page AND prev.date = g.date - 1
