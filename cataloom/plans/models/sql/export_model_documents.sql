WITH entries AS (
    SELECT file_id, table_name,
           ARRAY(SELECT DISTINCT column_name FROM catalog_columns
                 WHERE file_id = t.file_id AND table_name = t.table_name ORDER BY 1) AS column_names,
           ARRAY(SELECT DISTINCT measure_name FROM catalog_measures
                 WHERE file_id = t.file_id AND table_name = t.table_name ORDER BY 1) AS measure_names
    FROM (SELECT DISTINCT file_id, table_name FROM catalog_tables) t
),
loose AS (FROM catalog_measures ANTI JOIN catalog_tables USING (file_id, table_name))
SELECT file_id, file_path,
       ARRAY(SELECT struct_pack(table_name, column_names, measure_names) FROM entries
             WHERE file_id = f.file_id ORDER BY 1) AS model_tables,
       ARRAY(SELECT DISTINCT measure_name FROM loose WHERE file_id = f.file_id ORDER BY 1) AS loose_measures
FROM catalog_files f
