-- One row per row that a scan gives to a typed child table.
SELECT 'catalog_tables' AS table_name, scan_id FROM $load_model_tables
UNION ALL SELECT 'catalog_columns', scan_id FROM $load_model_columns
UNION ALL SELECT 'catalog_measures', scan_id FROM $load_measures
UNION ALL SELECT 'catalog_calc_tables', scan_id FROM $load_calculated_tables
UNION ALL SELECT 'catalog_queries', scan_id FROM $load_power_queries
UNION ALL SELECT 'catalog_parameters', scan_id FROM $load_parameters
UNION ALL SELECT 'catalog_relationships', scan_id FROM $load_relationships
UNION ALL SELECT 'catalog_statistics', scan_id FROM $load_column_statistics
UNION ALL SELECT 'catalog_metadata', scan_id FROM $load_metadata
