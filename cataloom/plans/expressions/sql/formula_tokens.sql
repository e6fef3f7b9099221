-- Each formula cut into comments, tokens, words, runs of white space and single other characters.
WITH formulas AS (
    SELECT 'measure' AS kind, measure_id AS object_id, file_id, expression FROM catalog_measures
    UNION ALL SELECT 'calc_table', calc_table_id, file_id, expression FROM catalog_calc_tables
),
cut AS (
    SELECT *, regexp_extract_all(expression,
        '(?s)//[^\n]*|--[^\n]*|/\*.*?(?:\*/|\z)|"(?:[^"]|"")*"?|''(?:[^'']|'''')*''?|\[(?:[^\]]|\]\])*\]?'
        || '|[\w.]+|[ \t\r\n]+|.') AS tokens
    FROM formulas
)
SELECT kind, object_id, file_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM cut
