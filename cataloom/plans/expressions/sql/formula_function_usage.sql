SELECT upper(token) AS function_name, count(*) AS calls,
       count(DISTINCT (kind, object_id)) AS expressions, count(DISTINCT file_id) AS files
FROM (FROM $formula_tokens WHERE NOT regexp_matches(token, '^[ \t\r\n]')
      QUALIFY lead(token) OVER (PARTITION BY kind, object_id ORDER BY place) = '(')
WHERE regexp_matches(token, '^[A-Za-z]')
GROUP BY ALL
