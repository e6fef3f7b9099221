WITH messages AS (
    SELECT *, CASE WHEN starts_with(error_message, 'connection_type=')
                   THEN nullif(strpos(error_message, ', database='), 0) END AS cut
    FROM catalog_files WHERE status = 'LiveConnection'
)
SELECT lower(nullif(substr(error_message, 17, cut - 17), 'None')) AS connection_type,
       nullif(substr(error_message, cut + 11), 'None') AS database_name,
       count(*) AS files, min(file_path) AS first_path, max(scan_started_at) AS last_scanned_at
FROM messages GROUP BY ALL
