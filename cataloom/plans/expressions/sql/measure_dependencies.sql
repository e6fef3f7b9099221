WITH RECURSIVE uses AS (
    SELECT DISTINCT file_id, lower(measure_name) AS here, ref_name AS there
    FROM $measure_references WHERE ref_table IS NULL AND names_measure
),
walks (file_id, measure_name, here, hops) AS (
    SELECT file_id, here, there, 1 FROM uses
    UNION
    SELECT file_id, measure_name, there, hops + 1
    FROM walks JOIN uses USING (file_id, here)
    JOIN (SELECT file_id, count(DISTINCT here) AS longest FROM uses GROUP BY ALL) USING (file_id)
    WHERE hops < longest
),
reached AS (SELECT file_id, measure_name, here AS depends_on, min(hops) AS hops FROM walks GROUP BY ALL)
SELECT *, EXISTS (FROM reached
                  WHERE file_id = r.file_id AND measure_name = r.depends_on AND depends_on = r.measure_name)
          AS is_circular
FROM reached r
