WITH direct AS (
    SELECT file_id, coalesce(ref_table, lower(table_name)) AS table_name, ref_name AS column_name,
           lower(measure_name) AS depends_on
    FROM $measure_references WHERE ref_table IS NOT NULL OR NOT names_measure
),
affected AS (
    SELECT file_id, table_name, column_name, depends_on AS measure_name, 1 AS hops FROM direct
    UNION ALL
    SELECT file_id, table_name, column_name, measure_name, hops + 1
    FROM direct JOIN $measure_dependencies USING (file_id, depends_on)
)
SELECT file_id, table_name, column_name,
       count(*) FILTER (hops = 1) AS direct_measures, count(*) AS affected_measures, max(hops) AS max_hops
FROM (SELECT * REPLACE (min(hops) AS hops) FROM affected GROUP BY ALL)
SEMI JOIN (SELECT file_id, lower(table_name) AS table_name, lower(column_name) AS column_name
           FROM catalog_columns) USING (file_id, table_name, column_name)
GROUP BY ALL
