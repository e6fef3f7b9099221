WITH scans AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY started_at DESC, scan_id DESC) = 1 AS is_last,
           regexp_replace(file_path, '[\x{10000}-\x{10FFFF}]', '..', 'g') AS units
    FROM (SELECT DISTINCT scan_id, file_path, started_at, content IS NULL AS is_unreadable FROM file_scans)
    WHERE suffix(file_path, '.pbix')
), reasons AS (
    SELECT *, unnest([if(is_unreadable, 'unreadable', NULL), if(length(units) > 1024, 'path_too_long', NULL),
                      if(length(string_split(units, '/')[-1]) > 255, 'name_too_long', NULL)]) AS reason
    FROM scans
)
SELECT file_path, reason, count(*) AS scans, min(started_at) AS first_at, max(started_at) AS last_at,
       bool_or(is_last) AS is_open, file_path IN (SELECT file_path FROM catalog_files) AS is_stored
FROM reasons WHERE reason IS NOT NULL GROUP BY file_path, reason
