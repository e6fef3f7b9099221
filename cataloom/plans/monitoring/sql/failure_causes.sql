SELECT error_kind, regexp_replace(string_split(error_text, chr(10))[1], '[0-9]+', '#', 'g') AS cause,
       count(DISTINCT scan_id) AS scans, count(DISTINCT file_path) AS files,
       min(started_at) AS first_at, max(started_at) AS last_at, min(scan_id) AS example_scan_id
FROM file_scans WHERE error_kind NOT IN ('live_connection', 'no_model')
GROUP BY ALL
