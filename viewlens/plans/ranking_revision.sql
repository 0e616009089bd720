-- Pages among the first 100 of month 2025-03 at publication or now, with both ranks.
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
totals AS (
    SELECT page, SUM(views) FILTER (landed_at <= TIMESTAMPTZ '2025-03-08 02:00:00+00') AS published, SUM(views) AS now
    FROM articles
    WHERE month_dir = '2025-03'
    GROUP BY page
),
ranked AS (
    SELECT *,
           CASE WHEN published IS NOT NULL
                THEN ROW_NUMBER() OVER (ORDER BY published DESC NULLS LAST, page) END AS published_rank,
           ROW_NUMBER() OVER (ORDER BY now DESC, page) AS current_rank
    FROM totals
)
SELECT page, published_rank, CAST(published AS BIGINT) AS published_views, current_rank, CAST(now AS BIGINT) AS current_views
FROM ranked
WHERE published_rank <= 100 OR current_rank <= 100
