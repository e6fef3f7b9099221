SELECT file_id, file_path, status, scan_started_at,
       count(*) AS child_rows, list_sort(list(DISTINCT table_name)) AS child_tables
FROM catalog_files JOIN $stored_child_rows USING (file_id)
WHERE status != 'Success'
GROUP BY ALL
