-- The catalog after a harvest. New ids and the explanations of failed validations are left null.
WITH registry AS (
    SELECT file_path, file_id, s.file_name, s.file_size_bytes, s.file_hash, started_at AS scan_started_at,
           finished_at AS scan_finished_at, s.status, message AS error_message
    FROM $applied_scans s LEFT JOIN catalog_files USING (file_path) WHERE is_last
    UNION ALL BY NAME
    FROM catalog_files ANTI JOIN $applied_scans USING (file_path)
)
SELECT registry.*,
       CASE WHEN loaded.scan_id IS NULL
            THEN (SELECT count(*) FROM $stored_child_rows c WHERE c.file_id = registry.file_id)
            ELSE (SELECT count(*) FROM $scanned_child_rows c WHERE c.scan_id = loaded.scan_id)
       END AS child_rows
FROM registry LEFT JOIN (FROM $applied_scans WHERE is_loaded) loaded USING (file_path)
