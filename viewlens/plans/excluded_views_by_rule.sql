-- French facts, views and pages of month 2025-03 removed by each ranking exclusion rule.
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
rules(rule, kind) AS (
    VALUES
        ('-', 'title'),
        ('Accueil', 'title'),
        ('Main_Page', 'title'),
        ('Wikipédia:Accueil_principal', 'title'),
        ('Aide:', 'prefix'),
        ('Category:', 'prefix'),
        ('Catégorie:', 'prefix'),
        ('Discussion:', 'prefix'),
        ('Discussion_', 'prefix'),
        ('Fichier:', 'prefix'),
        ('File:', 'prefix'),
        ('Help:', 'prefix'),
        ('MediaWiki:', 'prefix'),
        ('Module:', 'prefix'),
        ('Modèle:', 'prefix'),
        ('Portail:', 'prefix'),
        ('Portal:', 'prefix'),
        ('Project:', 'prefix'),
        ('Projet:', 'prefix'),
        ('Référence:', 'prefix'),
        ('Special:', 'prefix'),
        ('Spécial:', 'prefix'),
        ('Sujet:', 'prefix'),
        ('Template:', 'prefix'),
        ('User:', 'prefix'),
        ('Utilisateur:', 'prefix'),
        ('Wikipedia:', 'prefix'),
        ('Wikipédia:', 'prefix')
)
SELECT r.rule, r.kind,
       CAST(COUNT(*) AS BIGINT) AS facts,
       CAST(SUM(f.views) AS BIGINT) AS views,
       CAST(COUNT(DISTINCT f.page) AS BIGINT) AS pages
FROM facts f
JOIN rules r
  ON (r.kind = 'title' AND f.page = r.rule) OR (r.kind = 'prefix' AND starts_with(f.page, r.rule))
WHERE f.month_dir = '2025-03' AND f.project IN ('fr', 'fr.m')
GROUP BY r.rule, r.kind
