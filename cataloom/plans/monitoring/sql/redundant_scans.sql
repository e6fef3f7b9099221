WITH RECURSIVE scans AS (
    SELECT file_path, file_hash, status, epoch_us(finished_at) - epoch_us(started_at) AS micros,
           row_number() OVER (PARTITION BY file_path ORDER BY started_at, scan_id) AS turn
    FROM $report_scans JOIN $scan_outcomes USING (scan_id, file_path) WHERE status != 'Unregistered'
), replayed AS (
    SELECT file_path, 0::BIGINT AS turn, if(f.status = 'Success', f.file_hash, NULL) AS loaded, false AS is_skipped
    FROM scans LEFT JOIN catalog_files f USING (file_path) WHERE scans.turn = 1
    UNION ALL
    SELECT s.file_path, s.turn, if(s.file_hash = r.loaded OR s.status = 'Success', s.file_hash, NULL),
           s.file_hash IS NOT DISTINCT FROM r.loaded
    FROM replayed r JOIN scans s ON s.file_path = r.file_path AND s.turn = r.turn + 1
)
SELECT file_path, count(*) AS parsed_scans, count(*) FILTER (is_skipped) AS redundant_scans,
       sum(greatest(micros, 0)) FILTER (is_skipped) / 1e6 AS wasted_seconds
FROM scans JOIN replayed USING (file_path, turn) GROUP BY file_path HAVING bool_or(is_skipped)
