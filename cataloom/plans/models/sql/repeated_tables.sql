WITH shapes AS (
    SELECT file_id, lower(table_name) AS name, list_sort(list(DISTINCT lower(column_name))) AS column_names
    FROM catalog_columns GROUP BY ALL
),
listed AS (SELECT *, lower(table_name) AS name FROM catalog_tables)
SELECT name AS table_name, min(file_id) AS first_file_id, column_names,
       count(DISTINCT file_id) AS files, max(table_row_count) AS max_row_count
FROM (FROM shapes ANTI JOIN (FROM listed WHERE is_calculated_table) USING (file_id, name))
LEFT JOIN listed USING (file_id, name)
GROUP BY name, column_names
HAVING files > 1
