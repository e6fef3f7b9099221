SELECT date_trunc('hour', started_at) AS hour_start,
       CASE WHEN file_hash IS NULL THEN 'unreadable' WHEN finished_at IS NULL THEN 'unfinished'
            WHEN error_kind IS NULL THEN 'parsed'
            WHEN error_kind IN ('live_connection', 'no_model') THEN error_kind ELSE 'failed' END AS outcome,
       count(*) AS scans, coalesce(sum(file_size_bytes), 0)::BIGINT AS content_bytes,
       max(epoch_us(finished_at) - epoch_us(started_at)) AS longest_micros
FROM $report_scans GROUP BY ALL
