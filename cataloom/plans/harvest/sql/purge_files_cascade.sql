WITH purged AS (
    SELECT file_id FROM catalog_files ANTI JOIN file_scans USING (file_path)
    WHERE scan_started_at < TIMESTAMP '2025-07-01'
)
SELECT table_name, count(file_id) AS rows_before,
       count(*) FILTER (file_id IN (FROM purged)) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM $exported_table_names
LEFT JOIN (SELECT table_name, file_id FROM $stored_child_rows
           UNION ALL SELECT 'catalog_files', file_id FROM catalog_files) USING (table_name)
GROUP BY table_name
