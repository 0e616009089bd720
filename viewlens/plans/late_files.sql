-- Complete dump files that landed more than 3 hours after their hour ended.
WITH timed AS (
    SELECT month_dir, file_name, modified_at,
           try_strptime(regexp_extract(file_name, 'pageviews-([0-9]{8})-(?:([0-9]{2})0000)?', 1), '%Y%m%d')::DATE AS date,
           regexp_extract(file_name, 'pageviews-([0-9]{8})-(?:([0-9]{2})0000)?', 2) AS hour_digits
    FROM dump_files
    WHERE ends_with(file_name, '.gz') AND length > 0
),
ends AS (
    SELECT month_dir, file_name, modified_at,
           to_timestamp(0) + to_microseconds(
               (CAST(date - DATE '1970-01-01' AS BIGINT) * 86400 + CAST(hour_digits AS BIGINT) * 3600 + 3600) * 1000000
           ) AS hour_end
    FROM timed
    WHERE date IS NOT NULL AND hour_digits <> ''
)
SELECT month_dir, file_name, hour_end, modified_at,
       CAST(floor((epoch_us(modified_at) - epoch_us(hour_end)) / 1000000) AS BIGINT) AS delay_s
FROM ends
WHERE epoch_us(modified_at) - epoch_us(hour_end) > CAST(3 * 3600 AS BIGINT) * 1000000
