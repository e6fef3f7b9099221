SELECT scan_id, ordinal,
       max(text) FILTER (field = 'from_table') AS from_table,
       max(text) FILTER (field = 'from_column') AS from_column,
       max(text) FILTER (field = 'to_table') AS to_table,
       max(text) FILTER (field = 'to_column') AS to_column,
       max(text) FILTER (field = 'cardinality') AS cardinality,
       max(text) FILTER (field = 'cross_filter_direction') AS cross_filter_direction,
       max(flag) FILTER (field = 'is_active') AS is_active
FROM $chosen_cells WHERE extract_name = 'relationships' GROUP BY ALL
