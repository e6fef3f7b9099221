WITH structures AS (
    SELECT file_id, file_hash,
           ARRAY(SELECT DISTINCT [table_name, column_name, data_type] FROM catalog_columns
                 WHERE file_id = f.file_id ORDER BY 1) AS column_set,
           ARRAY(SELECT DISTINCT [measure_name, expression] FROM catalog_measures
                 WHERE file_id = f.file_id ORDER BY 1) AS measure_set,
           ARRAY(SELECT DISTINCT [from_table, from_column, to_table, to_column] FROM catalog_relationships
                 WHERE file_id = f.file_id ORDER BY 1) AS link_set
    FROM catalog_files f
)
SELECT unnest(list(file_id)) AS file_id, min(file_id) AS group_id, count(*) AS group_size,
       count(DISTINCT file_hash) AS distinct_hashes
FROM structures WHERE len(column_set) > 0
GROUP BY column_set, measure_set, link_set
HAVING group_size > 1
