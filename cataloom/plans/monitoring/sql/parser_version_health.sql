SELECT parser_version, count(*) AS scans,
       count(*) FILTER (status = 'Error' AND error_kind IS NOT NULL) AS crashed,
       count(*) FILTER (status = 'Error' AND error_kind IS NULL) AS refused,
       count(*) FILTER (status = 'Pending') AS unfinished,
       avg(epoch_us(finished_at) - epoch_us(started_at)) FILTER (finished_at >= started_at) / 1e6 AS mean_seconds,
       (crashed + refused + unfinished) / scans AS failure_share
FROM $scan_outcomes JOIN $report_scans USING (scan_id)
WHERE status != 'Unregistered'
GROUP BY parser_version
