-- The row count in the first statistics record of each table of each scan.
SELECT scan_id, named.text AS table_name, counted.text, counted.number
FROM $chosen_cells named JOIN $chosen_cells counted USING (scan_id, extract_name, ordinal)
WHERE named.field = 'table_name' AND counted.field = 'table_row_count'
QUALIFY row_number() OVER (PARTITION BY scan_id, named.text ORDER BY ordinal) = 1
