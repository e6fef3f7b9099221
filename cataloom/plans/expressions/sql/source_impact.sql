WITH affected AS (
    SELECT *, lower(table_name) AS loads,
           row_number() OVER (PARTITION BY connector, target, file_id, lower(table_name)) = 1 AS counts_its_table
    FROM $query_source_lineage
)
SELECT connector, target, count(DISTINCT file_id) AS files, count(*) FILTER (hops = 0) AS direct_queries,
       count(*) AS affected_queries, coalesce(sum(table_bytes) FILTER (counts_its_table), 0)::BIGINT AS model_bytes
FROM affected
LEFT JOIN (SELECT file_id, lower(table_name) AS loads, sum(size_bytes) AS table_bytes FROM $column_sizes GROUP BY ALL)
    USING (file_id, loads)
GROUP BY ALL
