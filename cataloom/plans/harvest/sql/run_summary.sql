SELECT started_at::DATE AS run_date, count(*) AS total,
       count(*) FILTER (status = 'Success') AS success,
       count(*) FILTER (status != 'Success') AS errors,
       count(*) FILTER (status = 'LiveConnection') AS live_connections,
       count(*) FILTER (status = 'NoModel') AS no_models,
       count(*) FILTER (status = 'Error') AS failed,
       count(*) FILTER (status = 'Pending') AS pending,
       count(*) FILTER (status = 'Unregistered') AS unregistered,
       count(DISTINCT file_path) AS files
FROM $scan_outcomes JOIN $report_scans USING (scan_id, file_path)
GROUP BY ROLLUP (run_date)
