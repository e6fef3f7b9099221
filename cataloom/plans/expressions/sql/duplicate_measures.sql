SELECT measure_id, file_id, measure_name,
       first(measure_id) OVER alike AS original_id, first(measure_name) OVER alike AS original_name
FROM $measure_definitions
WHERE definition != ''
WINDOW alike AS (PARTITION BY file_id, definition ORDER BY measure_id)
QUALIFY lower(measure_name) != lower(original_name)
