-- All column sizes of each data type, in order.
SELECT data_type, list(total_size_bytes ORDER BY total_size_bytes) AS sizes
FROM catalog_statistics
LEFT JOIN (FROM catalog_columns
           QUALIFY column_id = min(column_id) OVER (PARTITION BY file_id, table_name, column_name))
    USING (file_id, table_name, column_name)
WHERE total_size_bytes IS NOT NULL
GROUP BY ALL
