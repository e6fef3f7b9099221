SELECT file_path, file_name, file_size_bytes, file_hash, started_at AS seen_at
FROM $report_scans WHERE file_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY started_at DESC, scan_id DESC) = 1
