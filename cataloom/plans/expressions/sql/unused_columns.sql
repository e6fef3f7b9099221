WITH named AS (SELECT *, lower(table_name) AS t, lower(column_name) AS c FROM catalog_columns)
SELECT column_id, file_id, table_name, column_name,
       (SELECT first(total_size_bytes ORDER BY statistic_id) FROM catalog_statistics s
        WHERE s.file_id = n.file_id AND lower(s.table_name) = t AND lower(s.column_name) = c) AS total_size_bytes
FROM named n
WHERE NOT EXISTS (FROM $expression_references
                  WHERE file_id = n.file_id AND ref_name = c AND coalesce(ref_table, t) = t)
  AND NOT EXISTS (FROM catalog_relationships
                  WHERE file_id = n.file_id AND (lower(from_table) = t AND lower(from_column) = c
                                                 OR lower(to_table) = t AND lower(to_column) = c))
  AND NOT EXISTS (FROM named o
                  WHERE o.file_id = n.file_id AND o.t = n.t AND o.c != n.c AND lower(o.sort_by_column) = n.c)
