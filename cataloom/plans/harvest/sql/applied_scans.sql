-- The scans that a harvest applies, and which of them count for their path.
SELECT *,
       row_number() OVER (PARTITION BY file_path ORDER BY started_at DESC, scan_id DESC) = 1 AS is_last,
       row_number() OVER (PARTITION BY file_path, status ORDER BY started_at DESC, scan_id DESC) = 1
           AND status = 'Success' AS is_loaded
FROM $scan_outcomes JOIN $report_scans USING (scan_id, file_path)
WHERE status != 'Unregistered'
