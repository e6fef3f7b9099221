WITH RECURSIVE builds AS (
    SELECT DISTINCT i.file_id, i.table_name AS builder, name AS table_name
    FROM $code_items i JOIN catalog_queries q ON q.file_id = i.file_id AND q.table_name = name
    WHERE owner = 'query'
),
walks (file_id, table_name, connector, target, hops) AS (
    SELECT file_id, table_name, connector, target, 0 FROM $data_sources
    UNION
    SELECT file_id, builder, connector, target, hops + 1
    FROM walks JOIN builds USING (file_id, table_name)
    JOIN (SELECT file_id, count(DISTINCT builder) AS longest FROM builds GROUP BY ALL) USING (file_id)
    WHERE hops < longest
)
SELECT * REPLACE (min(hops) AS hops) FROM walks GROUP BY ALL
