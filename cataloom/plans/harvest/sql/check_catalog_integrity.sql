SELECT table_name, file_id, file_id NOT IN (SELECT file_id FROM catalog_files) AS is_orphan,
       count(*) AS row_count, count(*) - count(DISTINCT content) AS repeated_rows
FROM $stored_child_rows
GROUP BY ALL
HAVING is_orphan OR repeated_rows > 0
