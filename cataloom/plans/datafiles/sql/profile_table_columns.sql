WITH texts AS (
    SELECT 'customer' AS table_name, to_json(t) AS line FROM customer t
    UNION ALL SELECT 'orders', to_json(t) FROM orders t
    UNION ALL SELECT 'lineitem', to_json(t) FROM lineitem t
    UNION ALL SELECT 'part', to_json(t) FROM part t
    UNION ALL SELECT 'supplier', to_json(t) FROM supplier t
    UNION ALL SELECT 'events', to_json(t) FROM events t
    UNION ALL SELECT 'documents', to_json(t) FROM documents t
),
cells AS (
    SELECT table_name, cell.key AS column_name,
           CASE cell.value::VARCHAR WHEN 'null' THEN NULL WHEN 'NaN' THEN NULL WHEN '-0.0' THEN '0.0'
                ELSE cell.value::VARCHAR END AS value
    FROM (SELECT table_name, unnest(map_entries(line::MAP(VARCHAR, JSON))) AS cell FROM texts)
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS cardinality
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('customer', 'orders', 'lineitem', 'part', 'supplier', 'events', 'documents')
GROUP BY 1, 2
