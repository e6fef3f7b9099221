SELECT *, len(used_by) > 0 AS is_used
FROM (SELECT parameter_id, file_id, parameter_name,
             (SELECT text FROM $code_items
              WHERE owner = 'parameter' AND owner_id = parameter_id AND place = 1) AS text_value,
             ARRAY(SELECT DISTINCT table_name FROM $code_items
                   WHERE owner = 'query' AND file_id = p.file_id AND name = parameter_name ORDER BY 1) AS used_by
      FROM catalog_parameters p)
