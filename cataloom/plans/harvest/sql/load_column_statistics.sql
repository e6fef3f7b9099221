SELECT scan_id, ordinal,
       max(text) FILTER (field = 'table_name') AS table_name,
       max(text) FILTER (field = 'column_name') AS column_name,
       max(number) FILTER (field = 'cardinality') AS cardinality,
       max(number) FILTER (field = 'total_size_bytes') AS total_size_bytes,
       max(number) FILTER (field = 'data_size_bytes') AS data_size_bytes,
       max(number) FILTER (field = 'dictionary_size_bytes') AS dictionary_size_bytes,
       max(text) FILTER (field = 'encoding') AS encoding
FROM $chosen_cells WHERE extract_name = 'statistics' GROUP BY ALL
