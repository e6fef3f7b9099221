SELECT measure_id, m.file_id, table_name, measure_name, ref_table, ref_name,
       EXISTS (FROM catalog_measures WHERE file_id = m.file_id AND lower(measure_name) = ref_name) AS names_measure
FROM catalog_measures m JOIN $expression_references ON kind = 'measure' AND object_id = measure_id
