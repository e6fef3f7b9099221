WITH frames AS (
    SELECT scan_id, extract_name, list_sort(list(DISTINCT ordinal)) AS ordinals, max(emitted_at) AS emitted_at
    FROM extract_records GROUP BY ALL
)
SELECT scan_id,
       CASE WHEN file_path IS NULL THEN 'no_scan' WHEN count(extract_name) = 0 THEN 'no_records'
            ELSE 'matched' END AS state,
       file_path, coalesce(sum(len(ordinals)), 0)::BIGINT AS records, count(extract_name) AS frames,
       count(*) FILTER (ordinals != range(len(ordinals))) AS frames_with_gaps, max(emitted_at) AS last_emitted_at
FROM frames FULL JOIN (SELECT DISTINCT scan_id, file_path FROM file_scans) USING (scan_id)
GROUP BY scan_id, file_path
