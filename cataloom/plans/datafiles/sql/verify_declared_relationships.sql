WITH declared (from_table, from_column, to_table, to_column) AS (VALUES
    ('nation', 'n_regionkey', 'region', 'r_regionkey'),
    ('customer', 'c_nationkey', 'nation', 'n_nationkey'),
    ('supplier', 's_nationkey', 'nation', 'n_nationkey'),
    ('orders', 'o_custkey', 'customer', 'c_custkey'),
    ('events', 'user_id', 'customer', 'c_custkey'),
    ('lineitem', 'l_orderkey', 'orders', 'o_orderkey'),
    ('lineitem', 'l_partkey', 'part', 'p_partkey'),
    ('lineitem', 'l_suppkey', 'supplier', 's_suppkey'),
    ('labels', 'doc_id', 'documents', 'doc_id')
),
checked (from_column, value, is_matched) AS (
    SELECT 'n_regionkey', n_regionkey, n_regionkey IN (SELECT r_regionkey FROM region) FROM nation
    UNION ALL SELECT 'c_nationkey', c_nationkey, c_nationkey IN (SELECT n_nationkey FROM nation) FROM customer
    UNION ALL SELECT 's_nationkey', s_nationkey, s_nationkey IN (SELECT n_nationkey FROM nation) FROM supplier
    UNION ALL SELECT 'o_custkey', o_custkey, o_custkey IN (SELECT c_custkey FROM customer) FROM orders
    UNION ALL SELECT 'user_id', user_id, user_id IN (SELECT c_custkey FROM customer) FROM events
    UNION ALL SELECT 'l_orderkey', l_orderkey, l_orderkey IN (SELECT o_orderkey FROM orders) FROM lineitem
    UNION ALL SELECT 'l_partkey', l_partkey, l_partkey IN (SELECT p_partkey FROM part) FROM lineitem
    UNION ALL SELECT 'l_suppkey', l_suppkey, l_suppkey IN (SELECT s_suppkey FROM supplier) FROM lineitem
    UNION ALL SELECT 'doc_id', doc_id, doc_id IN (SELECT doc_id FROM documents) FROM labels
)
SELECT declared.*, count(checked.from_column) AS from_rows,
       count(checked.from_column) - count(value) AS null_rows,
       count(value) FILTER (is_matched IS NOT TRUE) AS unmatched_rows,
       count(DISTINCT value) FILTER (is_matched IS NOT TRUE) AS unmatched_values,
       if(count(value) > count(DISTINCT value), 'M:1', '1:1') AS cardinality
FROM declared LEFT JOIN checked USING (from_column)
GROUP BY ALL
