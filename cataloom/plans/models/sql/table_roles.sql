WITH degrees AS (
    SELECT *,
           (SELECT count(*) FROM $listed_links WHERE file_id = t.file_id AND from_table = table_name) AS points_to,
           (SELECT count(*) FROM $listed_links WHERE file_id = t.file_id AND to_table = table_name) AS pointed_at_by
    FROM $listed_tables t
),
roles AS (
    SELECT *, CASE WHEN points_to = 0 THEN if(pointed_at_by = 0, 'isolated', 'lookup')
                   ELSE if(pointed_at_by = 0, 'fact', 'intermediate') END AS role
    FROM degrees
)
SELECT *, CASE WHEN bool_or(role = 'intermediate') OVER model THEN 'snowflake'
               ELSE CASE count(*) FILTER (role = 'fact') OVER model
                    WHEN 0 THEN 'flat' WHEN 1 THEN 'star' ELSE 'constellation' END END AS model_shape
FROM roles WINDOW model AS (PARTITION BY file_id)
