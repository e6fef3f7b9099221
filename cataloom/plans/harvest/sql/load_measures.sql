SELECT scan_id, ordinal,
       max(text) FILTER (field = 'table_name') AS table_name,
       max(text) FILTER (field = 'measure_name') AS measure_name,
       max(text) FILTER (field = 'expression') AS expression,
       max(text) FILTER (field = 'format_string') AS format_string,
       max(flag) FILTER (field = 'is_hidden') AS is_hidden,
       max(text) FILTER (field = 'description') AS description
FROM $chosen_cells WHERE extract_name = 'dax_measures' GROUP BY ALL
