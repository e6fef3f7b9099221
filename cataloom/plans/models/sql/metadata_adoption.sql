WITH settings AS (
    SELECT nullif(last(metadata_value ORDER BY metadata_id) FILTER (metadata_key = 'AuthoringVersion'), 'None')
               AS authoring_version,
           lower(nullif(last(metadata_value ORDER BY metadata_id) FILTER (metadata_key = 'Culture'), 'None'))
               AS culture
    FROM catalog_files LEFT JOIN catalog_metadata USING (file_id)
    WHERE status = 'Success' GROUP BY file_id
)
SELECT 'both' AS level, authoring_version, culture, count(*) AS files FROM settings GROUP BY 2, 3
UNION ALL SELECT 'version', authoring_version, NULL, count(*) FROM settings GROUP BY 2
UNION ALL SELECT 'culture', NULL, culture, count(*) FROM settings GROUP BY 3
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM settings
