WITH members AS (
    SELECT file_id, len(members) AS size, unnest(members) AS member FROM $column_sets WHERE file_id = original
)
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b, count(*) AS shared_columns,
       a.size + b.size - shared_columns AS all_columns, shared_columns / all_columns AS similarity
FROM members a JOIN members b ON a.member = b.member AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size
HAVING 5 * shared_columns >= 4 * all_columns
