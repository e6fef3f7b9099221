-- The registry with scanned files marked Pending. New ids are left null.
WITH scanned AS (
    FROM $report_scans WHERE is_registrable
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY started_at DESC, scan_id DESC) = 1
)
SELECT file_path, file_id, if(file_id IS NULL, 'inserted', 'updated') AS action,
       s.file_name, s.file_size_bytes, s.file_hash, started_at AS scan_started_at,
       NULL::TIMESTAMP AS scan_finished_at, 'Pending' AS status, NULL::VARCHAR AS error_message
FROM scanned s LEFT JOIN catalog_files USING (file_path)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM catalog_files ANTI JOIN scanned USING (file_path)
