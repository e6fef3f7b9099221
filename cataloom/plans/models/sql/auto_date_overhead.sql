SELECT file_id, auto_tables,
       coalesce(sum(size_bytes) FILTER (regexp_matches(table_name, '^(LocalDateTable|DateTableTemplate)_')), 0)
           ::BIGINT AS auto_bytes,
       coalesce(sum(size_bytes), 0)::BIGINT AS model_bytes,
       auto_bytes / nullif(model_bytes, 0) AS share
FROM (SELECT file_id, count(DISTINCT table_name) AS auto_tables FROM catalog_tables
      WHERE regexp_matches(table_name, '^(LocalDateTable|DateTableTemplate)_') GROUP BY ALL)
LEFT JOIN $column_sizes USING (file_id)
GROUP BY file_id, auto_tables
