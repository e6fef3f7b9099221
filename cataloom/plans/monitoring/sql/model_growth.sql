WITH first_rows AS (
    FROM $load_column_statistics
    QUALIFY row_number() OVER (PARTITION BY scan_id, table_name, column_name ORDER BY ordinal) = 1
),
sizes AS (
    SELECT scan_id,
           try_cast(sum(coalesce(total_size_bytes,
                                 coalesce(data_size_bytes, 0)::HUGEINT + coalesce(dictionary_size_bytes, 0)))
                    AS BIGINT) AS model_bytes
    FROM first_rows GROUP BY scan_id
)
SELECT file_path, count(*) AS scans, min(started_at) AS first_at, max(started_at) AS last_at,
       first(model_bytes ORDER BY started_at, scan_id) AS first_bytes,
       last(model_bytes ORDER BY started_at, scan_id) AS last_bytes,
       max(model_bytes) AS peak_bytes,
       last_bytes / nullif(first_bytes, 0) - 1 AS growth
FROM $applied_scans JOIN sizes USING (scan_id)
WHERE status = 'Success'
GROUP BY file_path HAVING scans > 1
