-- The code of queries and parameters as a series of items, without comments and white space.
WITH code AS (
    SELECT 'query' AS owner, query_id AS owner_id, file_id, table_name, expression FROM catalog_queries
    UNION ALL SELECT 'parameter', parameter_id, file_id, NULL, expression FROM catalog_parameters
),
cut AS (
    SELECT * EXCLUDE (expression),
           [item FOR item IN regexp_extract_all(
                expression, '(?s)//[^\n]*|/\*.*?(?:\*/|\z)|#?"(?:[^"]|"")*"?|[\w.]+|[^ \t\r\n]')
            IF item[:2] NOT IN ('//', '/*')] AS items
    FROM code
)
SELECT *,
       CASE WHEN regexp_full_match(item, '"(?:[^"]|"")*"') THEN replace(item[2:-2], '""', '"') END AS text,
       CASE WHEN regexp_full_match(item, '#"(?:[^"]|"")*"') THEN replace(item[3:-2], '""', '"')
            WHEN regexp_full_match(item, '[\w.]+') THEN item END AS name
FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS place, unnest(items) AS item FROM cut)
