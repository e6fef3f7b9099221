SELECT file_id, source_table, target_table, min(hops) AS hops, bool_and(uses_back) AS needs_both_ways
FROM $filter_routes GROUP BY ALL
