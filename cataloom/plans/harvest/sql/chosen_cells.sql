-- The cell that feeds each catalog column of each record, and its value in every type.
WITH matches AS (
    SELECT c.*, s.field
    FROM $record_cells c
    JOIN (SELECT *, unnest(spellings) AS spelling, generate_subscripts(spellings, 1) AS choice
          FROM $cell_spellings) s
      ON s.extract_name = c.extract_name AND lower(spelling) = lower(cell_name)
    QUALIFY row_number() OVER (
        PARTITION BY scan_id, c.extract_name, ordinal, field ORDER BY choice, place DESC) = 1
)
SELECT scan_id, extract_name, ordinal, field, cell_name, text,
       lower(text) NOT IN ('', '0', '0.0', 'false') AS flag,
       CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(split_part(text, '.', 1) AS BIGINT) END AS number,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
             AND text NOT LIKE '0000%'
            THEN try_cast(text AS TIMESTAMP) END AS moment
FROM (SELECT DISTINCT scan_id, extract_name, ordinal FROM extract_records)
JOIN $cell_spellings USING (extract_name)
LEFT JOIN matches USING (scan_id, extract_name, ordinal, field)
