WITH checked AS (
    SELECT scan_id, target, ordinal, field, text, number, moment
    FROM $chosen_cells
    JOIN (VALUES ('schema', 'catalog_columns'), ('dax_measures', 'catalog_measures'),
                 ('dax_tables', 'catalog_calc_tables'), ('power_query', 'catalog_queries'),
                 ('m_parameters', 'catalog_parameters'), ('relationships', 'catalog_relationships'),
                 ('statistics', 'catalog_statistics')) AS feeds (extract_name, target) USING (extract_name)
    WHERE field != 'table_row_count'
    UNION ALL
    SELECT scan_id, 'catalog_metadata', ordinal, 'metadata_key', metadata_key, NULL, NULL FROM $load_metadata
    UNION ALL
    SELECT scan_id, 'catalog_tables', ordinal, 'table_name', table_name, NULL, NULL FROM $load_model_tables
    UNION ALL
    SELECT scan_id, 'catalog_tables', ordinal, 'table_row_count', text, number, NULL
    FROM $load_model_tables JOIN $first_row_counts USING (scan_id, table_name)
)
SELECT scan_id, target, ordinal, field,
       CASE WHEN text IS NULL THEN
                CASE WHEN field IN ('measure_name', 'parameter_name')
                       OR field = 'column_name' AND target = 'catalog_columns'
                       OR field = 'table_name' AND target NOT IN ('catalog_measures', 'catalog_statistics')
                     THEN 'missing' END
            WHEN field LIKE '%bytes' OR field = 'table_row_count'
              OR field = 'cardinality' AND target = 'catalog_statistics'
                THEN CASE WHEN number IS NULL THEN 'bad_value' END
            WHEN field = 'modified_time' THEN CASE WHEN moment IS NULL THEN 'bad_value' END
            WHEN field IN ('expression', 'description', 'is_hidden', 'is_key', 'is_active') THEN NULL
            WHEN length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) >
                 CASE WHEN field IN ('data_type', 'encoding') THEN 100
                      WHEN field IN ('cardinality', 'cross_filter_direction') THEN 50 ELSE 255 END
                THEN 'too_long'
       END AS rule
FROM checked WHERE rule IS NOT NULL
