SELECT 'catalog_' || unnest(['files', 'tables', 'columns', 'measures', 'calc_tables', 'queries',
                             'parameters', 'relationships', 'statistics', 'metadata']) AS table_name
