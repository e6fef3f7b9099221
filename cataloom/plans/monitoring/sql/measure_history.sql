WITH timeline AS (
    SELECT file_path, scan_id, started_at,
           row_number() OVER history AS place, lead(started_at) OVER history AS next_at
    FROM $applied_scans WHERE status = 'Success'
    WINDOW history AS (PARTITION BY file_path ORDER BY started_at, scan_id)
),
sightings AS (
    SELECT *, lag(place) OVER earlier IS DISTINCT FROM place - 1
              OR lag(expression) OVER earlier IS DISTINCT FROM expression AS is_start
    FROM (FROM $load_measures QUALIFY ordinal = min(ordinal) OVER (PARTITION BY scan_id, measure_name))
    JOIN timeline USING (scan_id)
    WINDOW earlier AS (PARTITION BY file_path, measure_name ORDER BY place)
)
SELECT file_path, measure_name, version, expression, count(*) AS scans,
       min(started_at) AS valid_from, last(next_at ORDER BY place) AS valid_to
FROM (SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY file_path, measure_name ORDER BY place)::INTEGER
                AS version
      FROM sightings)
GROUP BY ALL
