-- One row per cell of each distinct record; a missing value is null.
SELECT scan_id, extract_name, ordinal, emitted_at, place, cell.name AS cell_name,
       CASE WHEN cell.value NOT IN ('NaN', 'NaT') THEN cell.value END AS text
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
      FROM (SELECT DISTINCT * FROM extract_records))
