WITH links AS (
    SELECT file_id, lower(from_table) AS many, lower(to_table) AS one, cross_filter_direction
    FROM catalog_relationships WHERE is_active IS NOT FALSE AND many != one
)
SELECT file_id, one AS here, many AS there, false AS is_back FROM links
UNION SELECT file_id, many, one, true FROM links WHERE cross_filter_direction ILIKE 'both'
