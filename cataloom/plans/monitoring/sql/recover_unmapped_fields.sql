WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY scan_id, extract_name ORDER BY ordinal) - 1)::INTEGER AS position
    FROM (SELECT DISTINCT scan_id, extract_name, ordinal FROM extract_records)
    WHERE extract_name IN (SELECT extract_name FROM $cell_spellings) AND extract_name != 'metadata'
),
members AS (
    FROM $record_cells WHERE cell_name IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY scan_id, extract_name, ordinal, cell_name)
)
SELECT scan_id, members.extract_name, position, cell_name, text AS value
FROM members JOIN placed USING (scan_id, extract_name, ordinal)
ANTI JOIN $known_cell_names k ON k.extract_name = members.extract_name AND spelling = lower(cell_name)
WHERE text IS NOT NULL
