WITH described AS (
    SELECT file_id, lower(table_name) AS table_name, lower(column_name) AS column_name FROM catalog_columns
),
measured AS (
    SELECT file_id, lower(table_name) AS table_name, lower(column_name) AS column_name
    FROM catalog_statistics WHERE table_name IS NOT NULL
),
mentioned AS (
    SELECT file_id, table_name FROM described
    UNION SELECT file_id, table_name FROM measured
    UNION SELECT file_id, lower(table_name) FROM catalog_calc_tables
)
SELECT *, NULL::VARCHAR AS column_name, 'unlisted_table' AS finding FROM (FROM mentioned EXCEPT FROM $listed_tables)
UNION ALL
SELECT *, NULL, 'table_without_columns' FROM (FROM $listed_tables EXCEPT SELECT file_id, table_name FROM described)
UNION ALL
SELECT *, NULL, 'table_without_statistics' FROM (FROM $listed_tables EXCEPT SELECT file_id, table_name FROM measured)
UNION ALL
SELECT *, 'statistics_of_unknown_column' FROM (FROM measured WHERE column_name IS NOT NULL EXCEPT FROM described)
UNION ALL
SELECT *, 'sorted_by_unknown_column'
FROM (SELECT file_id, lower(table_name), lower(sort_by_column) FROM catalog_columns WHERE sort_by_column IS NOT NULL
      EXCEPT FROM described)
