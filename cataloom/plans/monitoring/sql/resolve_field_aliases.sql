SELECT parser_version, extract_name, field, cell_name,
       count(*) AS records, count(DISTINCT scan_id) AS scans, count(*) - count(text) AS missing
FROM $chosen_cells LEFT JOIN (SELECT DISTINCT scan_id, parser_version FROM file_scans) USING (scan_id)
WHERE field != 'table_row_count'
GROUP BY ALL
