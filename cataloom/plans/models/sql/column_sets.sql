-- Each file's set of columns, and the smallest file that has the same set.
SELECT *, min(file_id) OVER (PARTITION BY members) AS original
FROM (SELECT file_id, list_sort(list(DISTINCT [lower(table_name), lower(column_name)])) AS members
      FROM catalog_columns GROUP BY ALL)
