SELECT c.extract_name, cell_name, spelling IS NOT NULL AS is_known,
       count(DISTINCT (scan_id, ordinal)) AS records, count(DISTINCT scan_id) AS scans,
       min(emitted_at) AS first_emitted_at, max(emitted_at) AS last_emitted_at,
       list_sort(list_distinct(list(DISTINCT parser_version))) AS parser_versions
FROM $record_cells c
LEFT JOIN (SELECT DISTINCT scan_id, parser_version FROM file_scans) USING (scan_id)
LEFT JOIN $known_cell_names k ON k.extract_name = c.extract_name AND spelling = lower(cell_name)
WHERE cell_name IS NOT NULL
GROUP BY ALL
