WITH objects AS (
    SELECT 'column' AS kind, column_id AS object_id, file_id, column_name AS name, NULL AS expression
    FROM catalog_columns
    UNION ALL SELECT 'measure', measure_id, file_id, measure_name, expression FROM catalog_measures
    UNION ALL SELECT 'calc_table', calc_table_id, file_id, table_name, expression FROM catalog_calc_tables
    UNION ALL SELECT 'query', query_id, file_id, table_name, expression FROM catalog_queries
)
SELECT term, kind, object_id, file_id, file_path, name,
       contains(lower(name), term) AS in_name, contains(lower(coalesce(expression, '')), term) AS in_expression
FROM (SELECT *, unnest(['margin', 'unit cost', 'net_amount', 'größe', 'sql-main.corp.example']) AS term
      FROM objects)
LEFT JOIN catalog_files USING (file_id)
WHERE in_name OR in_expression
