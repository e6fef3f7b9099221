SELECT scan_id, file_path,
       CASE WHEN NOT is_registrable THEN 'Unregistered'
            WHEN finished_at IS NULL THEN 'Pending'
            WHEN error_kind = 'live_connection' THEN 'LiveConnection'
            WHEN error_kind = 'no_model' THEN 'NoModel'
            WHEN error_kind IS NOT NULL OR found > 0 THEN 'Error'
            ELSE 'Success' END AS status,
       CASE WHEN status = 'LiveConnection'
            THEN 'connection_type=' || coalesce(connection_type, 'None')
                 || ', database=' || coalesce(database_name, 'None')
            WHEN status IN ('NoModel', 'Error') AND error_kind IS NOT NULL THEN error_text END AS message,
       coalesce(found, 0) AS violations
FROM $report_scans
LEFT JOIN (SELECT scan_id, count(*) AS found FROM $validate_extracts GROUP BY ALL) USING (scan_id)
