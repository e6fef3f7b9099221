SELECT name_key, row_number() OVER (PARTITION BY name_key ORDER BY files DESC, first_measure_id) AS position,
       definition, first_measure_id, files, count(*) OVER (PARTITION BY name_key) AS variants
FROM (SELECT trim(lower(measure_name), ' ') AS name_key, definition,
             min(measure_id) AS first_measure_id, count(DISTINCT file_id) AS files
      FROM $measure_definitions GROUP BY ALL)
QUALIFY variants > 1
