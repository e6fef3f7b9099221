WITH placed AS (
    SELECT *, unnest([file_path[:n] FOR n IN range(1, length(file_path) + 1) IF file_path[n] = '/']) AS folder
    FROM catalog_files
    LEFT JOIN (SELECT file_id, sum(size_bytes) AS memory FROM $column_sizes GROUP BY ALL) USING (file_id)
)
SELECT folder, (len(string_split(folder, '/')) - 1)::INTEGER AS depth,
       count(*) AS files, count(*) FILTER (status != 'Success') AS unsuccessful,
       coalesce(sum(file_size_bytes), 0)::BIGINT AS file_bytes, coalesce(sum(memory), 0)::BIGINT AS model_bytes
FROM placed GROUP BY ALL
