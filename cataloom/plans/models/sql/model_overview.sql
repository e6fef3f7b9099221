SELECT file_id, file_path, status,
       (SELECT count(DISTINCT table_name) FROM catalog_tables WHERE file_id = f.file_id) AS table_count,
       (SELECT count(DISTINCT table_name) FROM catalog_tables
        WHERE file_id = f.file_id AND is_calculated_table) AS calculated_count,
       (SELECT count(DISTINCT [table_name, column_name]) FROM catalog_columns
        WHERE file_id = f.file_id) AS column_count,
       (SELECT count(DISTINCT measure_name) FROM catalog_measures WHERE file_id = f.file_id) AS measure_count,
       (SELECT count(DISTINCT table_name) FROM catalog_queries WHERE file_id = f.file_id) AS query_count,
       (SELECT count(DISTINCT [from_table, from_column, to_table, to_column]) FROM catalog_relationships
        WHERE file_id = f.file_id) AS relationship_count,
       (SELECT sum(size_bytes)::BIGINT FROM $column_sizes WHERE file_id = f.file_id) AS model_bytes
FROM catalog_files f
