-- Expected hourly dump files of the first 7 days of 2025-03 absent or empty in the listing.
WITH slots AS (
    SELECT d AS date, h AS hour,
           'pageviews-' || strftime(d, '%Y%m%d') || '-' || lpad(CAST(h AS VARCHAR), 2, '0') || '0000.gz' AS file_name
    FROM (
        SELECT CAST(DATE '2025-03-01' + CAST(i // 24 AS INTEGER) AS DATE) AS d, CAST(i % 24 AS INTEGER) AS h
        FROM range(7 * 24) t(i)
    )
)
SELECT s.date, s.hour, s.file_name,
       strftime(s.date, '%Y') || '/' || strftime(s.date, '%Y-%m') || '/' || s.file_name AS archive_path
FROM slots s
WHERE NOT EXISTS (
    SELECT 1 FROM dump_files f
    WHERE f.month_dir = '2025-03' AND f.file_name = s.file_name AND f.length > 0
)
