SELECT regexp_replace(lower(column_name), '[ _]', '', 'g') AS name_key, count(DISTINCT file_id) AS files,
       (SELECT count(DISTINCT file_id) FROM catalog_columns) AS total_files
FROM catalog_columns GROUP BY 1
