SELECT scan_id, ordinal,
       max(text) FILTER (field = 'table_name') AS table_name,
       max(text) FILTER (field = 'column_name') AS column_name,
       max(text) FILTER (field = 'data_type') AS data_type,
       max(flag) FILTER (field = 'is_hidden') AS is_hidden,
       max(flag) FILTER (field = 'is_key') AS is_key,
       max(text) FILTER (field = 'sort_by_column') AS sort_by_column
FROM $chosen_cells WHERE extract_name = 'schema' GROUP BY ALL
