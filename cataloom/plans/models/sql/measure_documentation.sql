WITH visible AS (
    FROM catalog_measures
    QUALIFY measure_id = min(measure_id) OVER (PARTITION BY file_id, measure_name) AND is_hidden IS NOT TRUE
)
SELECT CASE WHEN len(parts) > 3 THEN parts[3] END AS department,
       count(DISTINCT file_id) AS files, count(measure_id) AS visible,
       count(*) FILTER (trim(description, E' \t\r\n') != '') AS described,
       count(*) FILTER (trim(format_string, E' \t\r\n') != '') AS formatted,
       described / nullif(count(measure_id), 0) AS described_share
FROM (SELECT file_id, string_split(file_path, '/') AS parts FROM catalog_files)
LEFT JOIN visible USING (file_id)
GROUP BY 1
