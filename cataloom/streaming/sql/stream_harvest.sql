SELECT file_path, s.scan_id, s.status, s.file_hash, loaded.scan_id AS loaded_scan_id,
       (SELECT count(*) FROM $scanned_child_rows WHERE scan_id = loaded.scan_id) AS child_rows
FROM $applied_scans s LEFT JOIN (FROM $applied_scans WHERE is_loaded) loaded USING (file_path)
WHERE s.is_last
