SELECT scan_id, ordinal,
       max(text) FILTER (field = 'parameter_name') AS parameter_name,
       max(text) FILTER (field = 'description') AS description,
       max(text) FILTER (field = 'expression') AS expression,
       max(moment) FILTER (field = 'modified_time') AS modified_time
FROM $chosen_cells WHERE extract_name = 'm_parameters' GROUP BY ALL
