-- The active links between two different listed tables.
SELECT DISTINCT r.file_id, a.table_name AS from_table, b.table_name AS to_table
FROM catalog_relationships r
JOIN $listed_tables a ON a.file_id = r.file_id AND a.table_name = lower(r.from_table)
JOIN $listed_tables b ON b.file_id = r.file_id AND b.table_name = lower(r.to_table)
WHERE is_active IS NOT FALSE AND a.table_name != b.table_name
