WITH ordered AS (
    SELECT *, row_number() OVER history AS place, lead(started_at) OVER history AS next_at,
           row_number() OVER (PARTITION BY file_path, error_kind IS NULL ORDER BY started_at, scan_id) AS alike
    FROM (SELECT DISTINCT * FROM file_scans WHERE finished_at IS NOT NULL)
    WINDOW history AS (PARTITION BY file_path ORDER BY started_at, scan_id)
)
SELECT first(scan_id ORDER BY place) AS first_scan_id, file_path, count(*) AS scans,
       min(started_at) AS first_at, max(started_at) AS last_at,
       last(error_kind ORDER BY place) AS last_error_kind, last(next_at ORDER BY place) AS recovered_at
FROM ordered WHERE error_kind IS NOT NULL
GROUP BY file_path, place - alike
HAVING scans > 1
