SELECT measure_id, ref_table, ref_name, file_id, measure_name,
       CASE WHEN ref_table IS NULL THEN 'unknown_name'
            WHEN EXISTS (FROM catalog_columns c WHERE c.file_id = r.file_id AND lower(c.table_name) = ref_table)
            THEN 'unknown_column' ELSE 'unknown_table' END AS problem
FROM $measure_references r
WHERE NOT names_measure
  AND NOT EXISTS (FROM catalog_columns c
                  WHERE c.file_id = r.file_id AND lower(column_name) = ref_name
                    AND (ref_table IS NULL OR lower(c.table_name) = ref_table))
