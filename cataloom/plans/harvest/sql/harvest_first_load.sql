WITH loaded AS (FROM $applied_scans WHERE is_loaded),
written AS (
    SELECT table_name, file_path FROM $scanned_child_rows JOIN loaded USING (scan_id)
    UNION ALL
    SELECT 'catalog_files', file_path FROM $applied_scans WHERE is_last
    UNION ALL
    SELECT 'catalog_raw_extracts', file_path
    FROM (SELECT DISTINCT scan_id, extract_name FROM $chosen_cells WHERE extract_name != 'metadata')
    JOIN loaded USING (scan_id)
)
SELECT table_name, count(file_path) AS row_count, count(DISTINCT file_path) AS file_count
FROM (FROM $exported_table_names UNION ALL SELECT 'catalog_raw_extracts')
LEFT JOIN written USING (table_name)
GROUP BY ALL
