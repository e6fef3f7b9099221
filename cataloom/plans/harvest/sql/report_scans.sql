-- The distinct scans of report files, with name, size and hash.
SELECT DISTINCT * EXCLUDE (content),
       string_split(file_path, '/')[-1] AS file_name,
       octet_length(content) AS file_size_bytes,
       sha256(content) AS file_hash,
       content IS NOT NULL
           AND length(regexp_replace(file_path, '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 1024
           AND length(regexp_replace(file_name, '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 255 AS is_registrable
FROM file_scans WHERE file_path LIKE '%.pbix'
