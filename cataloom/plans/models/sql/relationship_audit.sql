WITH known AS (
    SELECT file_id, lower(table_name) AS t, lower(column_name) AS c, first(data_type ORDER BY column_id) AS kind
    FROM catalog_columns GROUP BY ALL
),
links AS (
    SELECT *, [lower(from_table), lower(from_column), lower(to_table), lower(to_column)] AS ends,
           row_number() OVER (PARTITION BY file_id, ends ORDER BY relationship_id) AS turn
    FROM catalog_relationships
),
findings AS (
    SELECT relationship_id, unnest([
               CASE WHEN list_count(ends) < 4 THEN 'incomplete' END,
               CASE WHEN list_count(ends[1:2]) = 2 AND a.t IS NULL OR list_count(ends[3:4]) = 2 AND b.t IS NULL
                    THEN 'unknown_column' END,
               CASE WHEN a.kind != b.kind THEN 'type_mismatch' END,
               CASE WHEN list_count(ends) = 4 AND turn > 1 THEN 'repeated' END,
               CASE WHEN ends[1] = ends[3] THEN 'self_link' END,
               CASE WHEN cross_filter_direction ILIKE 'both' THEN 'both_ways' END,
               CASE WHEN cardinality ILIKE 'M:M' THEN 'many_to_many' END,
               CASE WHEN is_active IS FALSE THEN 'inactive' END
           ]) AS finding, links.file_id
    FROM links
    LEFT JOIN known a ON a.file_id = links.file_id AND a.t = ends[1] AND a.c = ends[2]
    LEFT JOIN known b ON b.file_id = links.file_id AND b.t = ends[3] AND b.c = ends[4]
)
FROM findings WHERE finding IS NOT NULL
