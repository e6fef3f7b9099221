-- One row per row of a stored typed child table, with its values but without its own id.
SELECT 'catalog_tables' AS table_name, file_id, to_json(t) AS content
    FROM (SELECT * EXCLUDE (table_id) FROM catalog_tables) t
UNION ALL SELECT 'catalog_columns', file_id, to_json(t)
    FROM (SELECT * EXCLUDE (column_id) FROM catalog_columns) t
UNION ALL SELECT 'catalog_measures', file_id, to_json(t)
    FROM (SELECT * EXCLUDE (measure_id) FROM catalog_measures) t
UNION ALL SELECT 'catalog_calc_tables', file_id, to_json(t)
    FROM (SELECT * EXCLUDE (calc_table_id) FROM catalog_calc_tables) t
UNION ALL SELECT 'catalog_queries', file_id, to_json(t)
    FROM (SELECT * EXCLUDE (query_id) FROM catalog_queries) t
UNION ALL SELECT 'catalog_parameters', file_id, to_json(t)
    FROM (SELECT * EXCLUDE (parameter_id) FROM catalog_parameters) t
UNION ALL SELECT 'catalog_relationships', file_id, to_json(t)
    FROM (SELECT * EXCLUDE (relationship_id) FROM catalog_relationships) t
UNION ALL SELECT 'catalog_statistics', file_id, to_json(t)
    FROM (SELECT * EXCLUDE (statistic_id) FROM catalog_statistics) t
UNION ALL SELECT 'catalog_metadata', file_id, to_json(t)
    FROM (SELECT * EXCLUDE (metadata_id) FROM catalog_metadata) t
