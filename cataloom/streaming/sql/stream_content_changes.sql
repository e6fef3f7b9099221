SELECT scan_id, file_path, started_at,
       if(row_number() OVER history = 1 AND file_id IS NULL, 'new', 'changed') AS change,
       lag(s.file_hash, 1, f.file_hash) OVER history AS previous_hash, s.file_hash
FROM $report_scans s LEFT JOIN catalog_files f USING (file_path)
WHERE s.file_hash IS NOT NULL
WINDOW history AS (PARTITION BY file_path ORDER BY started_at, scan_id)
QUALIFY previous_hash IS DISTINCT FROM s.file_hash
