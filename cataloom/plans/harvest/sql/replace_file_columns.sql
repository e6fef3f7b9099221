WITH loaded AS (FROM $applied_scans WHERE is_loaded)
SELECT file_path, c.* EXCLUDE (ordinal) FROM $load_model_columns c JOIN loaded USING (scan_id)
UNION ALL
SELECT file_path, NULL, c.* EXCLUDE (column_id, file_id)
FROM catalog_columns c JOIN catalog_files USING (file_id) ANTI JOIN loaded USING (file_path)
