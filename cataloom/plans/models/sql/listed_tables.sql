SELECT DISTINCT file_id, lower(table_name) AS table_name FROM catalog_tables
