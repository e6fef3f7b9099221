SELECT file_path, file_hash, count(*) OVER same AS copies, min(file_path) OVER same AS first_path
FROM (SELECT file_path, file_hash FROM $last_seen_files
      UNION ALL
      SELECT file_path, file_hash FROM catalog_files ANTI JOIN $last_seen_files USING (file_path))
WHERE file_hash IS NOT NULL
WINDOW same AS (PARTITION BY file_hash)
QUALIFY copies > 1
