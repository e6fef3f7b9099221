SELECT *, coalesce(total_size_bytes, coalesce(data_size_bytes, 0) + coalesce(dictionary_size_bytes, 0))
          AS size_bytes
FROM catalog_statistics
QUALIFY row_number() OVER (PARTITION BY file_id, table_name, column_name ORDER BY statistic_id) = 1
