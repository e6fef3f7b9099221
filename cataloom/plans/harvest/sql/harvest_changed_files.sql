SELECT file_path,
       CASE WHEN f.status = 'Success' AND f.file_hash = s.file_hash THEN 'skipped'
            WHEN file_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       if(action = 'skipped', f.status, s.status) AS status,
       s.file_hash,
       if(action = 'skipped', f.scan_started_at, started_at) AS scan_started_at,
       CASE WHEN action != 'skipped' AND s.status = 'Success'
            THEN (SELECT count(*) FROM $scanned_child_rows c WHERE c.scan_id = s.scan_id)
            ELSE (SELECT count(*) FROM $stored_child_rows c WHERE c.file_id = f.file_id)
       END AS child_rows
FROM $applied_scans s LEFT JOIN catalog_files f USING (file_path)
WHERE is_last
