WITH named AS (
    SELECT DISTINCT file_id, lower(table_name) AS table_name, lower(column_name) AS column_name FROM catalog_columns
),
declared AS (
    SELECT DISTINCT file_id, lower(from_table) AS from_table, lower(from_column) AS from_column,
                    lower(to_table) AS to_table, lower(to_column) AS to_column
    FROM catalog_relationships
),
usual AS (
    SELECT from_table, from_column, to_table, to_column
    FROM declared WHERE from_table != to_table AND from_column IS NOT NULL AND to_column IS NOT NULL
    GROUP BY from_table, from_column, to_table, to_column
    QUALIFY row_number() OVER (PARTITION BY from_table, from_column ORDER BY count(*) DESC, to_table, to_column) = 1
),
possible AS (
    SELECT a.file_id, usual.*
    FROM usual
    JOIN named a ON a.table_name = from_table AND a.column_name = from_column
    JOIN named b ON b.table_name = to_table AND b.column_name = to_column AND b.file_id = a.file_id
),
supported AS (
    SELECT possible.*, count(declared.file_id) OVER link AS linked_files, count(*) OVER link AS possible_files
    FROM possible LEFT JOIN declared USING (file_id, from_table, from_column, to_table, to_column)
    WINDOW link AS (PARTITION BY from_table, from_column)
)
FROM supported s
WHERE linked_files >= 3 AND 2 * linked_files >= possible_files AND NOT EXISTS (
    FROM declared d
    WHERE d.file_id = s.file_id AND (d.from_table = s.from_table AND d.to_table = s.to_table
                                  OR d.from_table = s.to_table AND d.to_table = s.from_table)
)
