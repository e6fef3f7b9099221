SELECT scan_id, ordinal,
       max(text) FILTER (field = 'table_name') AS table_name,
       max(text) FILTER (field = 'expression') AS expression
FROM $chosen_cells WHERE extract_name = 'dax_tables' GROUP BY ALL
