SELECT *, column_count / sum(column_count) OVER (PARTITION BY name_key) AS share,
       row_number() OVER (PARTITION BY name_key ORDER BY column_count DESC, data_type) = 1 AS is_usual
FROM (SELECT regexp_replace(lower(column_name), '[ _]', '', 'g') AS name_key, data_type,
             count(DISTINCT (file_id, table_name, column_name)) AS column_count, count(DISTINCT file_id) AS files
      FROM catalog_columns WHERE data_type IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
