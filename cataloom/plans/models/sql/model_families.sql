WITH RECURSIVE close AS (
    SELECT file_id_a AS here, file_id_b AS there FROM $similar_models
    UNION ALL SELECT file_id_b, file_id_a FROM $similar_models
),
related (original, relative) AS (
    SELECT original, original FROM $column_sets
    UNION SELECT original, there FROM related JOIN close ON here = relative
)
SELECT file_id, family_id, count(*) OVER kin AS family_size, count(DISTINCT original) OVER kin AS variants
FROM $column_sets JOIN (SELECT original, min(relative) AS family_id FROM related GROUP BY ALL) USING (original)
WINDOW kin AS (PARTITION BY family_id)
