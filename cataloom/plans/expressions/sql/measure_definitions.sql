-- Each measure's formula without comments and layout, in lower case except for its texts.
SELECT measure_id, m.file_id, measure_name,
       coalesce(string_agg(if(token[1] = '"', token, lower(token)), '' ORDER BY place)
                FILTER (NOT regexp_matches(token, '^(//|--|/\*|[ \t\r\n])')), '') AS definition
FROM catalog_measures m LEFT JOIN $formula_tokens ON kind = 'measure' AND object_id = measure_id
WHERE expression IS NOT NULL
GROUP BY ALL
