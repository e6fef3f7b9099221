SELECT scan_id, ordinal,
       max(CASE WHEN cell_name IS NULL THEN 'unknown' ELSE coalesce(text, 'None') END)
           FILTER (field = 'metadata_key') AS metadata_key,
       max(text) FILTER (field = 'metadata_value') AS metadata_value
FROM $chosen_cells WHERE extract_name = 'metadata' GROUP BY ALL
UNION ALL
SELECT scan_id, (place - 1)::INTEGER, coalesce(entry.name, 'None'), coalesce(entry.value, 'None')
FROM (SELECT scan_id, unnest(metadata) AS entry, generate_subscripts(metadata, 1) AS place
      FROM (SELECT DISTINCT scan_id, metadata FROM file_scans))
WHERE scan_id NOT IN (SELECT scan_id FROM extract_records WHERE extract_name = 'metadata')
