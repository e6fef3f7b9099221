SELECT file_path, file_id, f.file_hash AS stored_hash, s.file_hash AS current_hash,
       CASE WHEN seen_at IS NULL THEN 'unseen'
            WHEN file_id IS NULL THEN 'new'
            WHEN stored_hash IS DISTINCT FROM current_hash THEN 'changed'
            WHEN status != 'Success' THEN 'retry'
            ELSE 'unchanged' END AS change,
       change NOT IN ('unseen', 'unchanged') AS needs_extract
FROM $last_seen_files s FULL JOIN catalog_files f USING (file_path)
