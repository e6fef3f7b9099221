WITH RECURSIVE links (file_id, here, there) AS (
    FROM $listed_links UNION ALL SELECT file_id, to_table, from_table FROM $listed_links
),
connected (file_id, table_name, here) AS (
    SELECT file_id, table_name, table_name FROM $listed_tables
    UNION SELECT file_id, table_name, there FROM connected JOIN links USING (file_id, here)
)
SELECT *, count(DISTINCT island) OVER (PARTITION BY file_id) AS islands
FROM (SELECT file_id, table_name, min(here) AS island, count(*) AS island_size FROM connected GROUP BY ALL)
