SELECT scan_id, extract_name, ordinal,
       len([1 FOR cell IN cells IF cell.value IS NULL OR cell.value IN ('NaN', 'NaT')])::INTEGER AS missing_cells,
       row_number() OVER (PARTITION BY scan_id, extract_name ORDER BY missing_cells, ordinal) AS position
FROM (SELECT DISTINCT * FROM extract_records)
