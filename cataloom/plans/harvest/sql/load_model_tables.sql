SELECT scan_id, (place - 1)::INTEGER AS ordinal, table_name,
       EXISTS (FROM $chosen_cells c
               WHERE c.scan_id = listed.scan_id AND c.text = listed.table_name
                 AND extract_name = 'dax_tables' AND field = 'table_name') AS is_calculated_table,
       number AS table_row_count
FROM (SELECT scan_id, unnest(table_names) AS table_name, generate_subscripts(table_names, 1) AS place
      FROM (SELECT DISTINCT scan_id, table_names FROM file_scans)) listed
LEFT JOIN $first_row_counts USING (scan_id, table_name)
