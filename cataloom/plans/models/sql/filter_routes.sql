-- Every route that a filter can take without visiting a table twice.
WITH RECURSIVE routes (file_id, route, uses_back) AS (
    SELECT file_id, [here, there], is_back FROM $filter_flows
    UNION
    SELECT r.file_id, list_append(route, there), uses_back OR is_back
    FROM routes r JOIN $filter_flows f ON f.file_id = r.file_id AND here = route[-1]
    WHERE NOT list_contains(route, there)
)
SELECT *, route[1] AS source_table, route[-1] AS target_table, (len(route) - 1)::INTEGER AS hops FROM routes
