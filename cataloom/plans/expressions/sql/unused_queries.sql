WITH RECURSIVE needed (file_id, table_name) AS (
    SELECT q.file_id, q.table_name
    FROM catalog_queries q JOIN catalog_tables t ON t.file_id = q.file_id AND lower(t.table_name) = lower(q.table_name)
    UNION
    SELECT file_id, name FROM needed JOIN $code_items USING (file_id, table_name) WHERE owner = 'query'
)
SELECT query_id, file_id, table_name
FROM catalog_queries ANTI JOIN needed USING (file_id, table_name)
WHERE file_id IN (SELECT file_id FROM catalog_tables)
