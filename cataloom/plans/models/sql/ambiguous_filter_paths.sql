SELECT file_id, source_table, target_table, min(hops) AS shortest_hops
FROM $filter_routes GROUP BY ALL HAVING count(DISTINCT route) > 1
