-- Dump files held by several folders, and whether all copies have the same multiset of lines.
WITH copies AS (
    SELECT file_name, month_dir, MIN(landed_at) AS landed_at, CAST(COUNT(*) AS BIGINT) AS lines
    FROM dump_lines
    GROUP BY file_name, month_dir
),
names AS (
    SELECT file_name, CAST(COUNT(*) AS BIGINT) AS folders
    FROM copies
    GROUP BY file_name
    HAVING COUNT(*) >= 2
),
sorted_copies AS (
    SELECT d.file_name, d.month_dir, list(d.value ORDER BY d.value) AS all_lines
    FROM dump_lines d
    WHERE d.file_name IN (SELECT file_name FROM names)
    GROUP BY d.file_name, d.month_dir
),
agreement AS (
    SELECT file_name, COUNT(DISTINCT all_lines) = 1 AS same_lines
    FROM sorted_copies
    GROUP BY file_name
)
SELECT c.file_name, c.month_dir, c.landed_at, c.lines, n.folders, a.same_lines
FROM copies c
JOIN names n USING (file_name)
JOIN agreement a USING (file_name)
