SELECT file_id, (row_number() OVER by_size)::INTEGER AS position,
       table_name, column_name, cardinality, size_bytes,
       size_bytes / nullif(sum(size_bytes) OVER (PARTITION BY file_id), 0) AS share,
       sum(size_bytes) OVER by_size / nullif(sum(size_bytes) OVER (PARTITION BY file_id), 0) AS running_share
FROM $column_sizes
WINDOW by_size AS (PARTITION BY file_id ORDER BY size_bytes DESC, statistic_id)
QUALIFY position <= 5
