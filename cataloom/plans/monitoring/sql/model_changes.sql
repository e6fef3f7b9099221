WITH rescanned AS (
    SELECT file_id, scan_id FROM $applied_scans JOIN catalog_files USING (file_path) WHERE is_loaded
),
stored AS (
    FROM catalog_columns JOIN rescanned USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_id, table_name, column_name ORDER BY column_id) = 1
),
scanned AS (
    FROM $load_model_columns JOIN rescanned USING (scan_id)
    QUALIFY row_number() OVER (PARTITION BY file_id, table_name, column_name ORDER BY ordinal) = 1
)
SELECT file_id, table_name, column_name,
       CASE WHEN column_id IS NULL THEN 'added' WHEN ordinal IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       stored.data_type AS old_type, scanned.data_type AS new_type
FROM stored FULL JOIN scanned USING (file_id, table_name, column_name)
WHERE change != 'retyped' OR old_type != new_type
