WITH calls AS (
    SELECT owner_id AS query_id, file_id, table_name, item AS connector,
           lead(item, 3) OVER code IN (',', ')') AS is_single,
           lead(text, 2) OVER code AS given, lead(name, 2) OVER code AS parameter_name
    FROM $code_items WHERE owner = 'query'
    WINDOW code AS (PARTITION BY owner_id ORDER BY place)
    QUALIFY lead(item) OVER code = '(' AND item IN
        ('Sql.Database', 'Odbc.DataSource', 'OData.Feed', 'Web.Contents', 'File.Contents', 'Folder.Files')
),
settings AS (
    SELECT file_id, parameter_name, first(text_value ORDER BY parameter_id) AS setting
    FROM $parameter_usage GROUP BY ALL
)
SELECT query_id, connector, if(connector = 'Sql.Database', lower(stated), stated) AS target,
       file_id, table_name, count(*) AS calls
FROM (SELECT *, CASE WHEN is_single THEN coalesce(given, setting) END AS stated
      FROM calls LEFT JOIN settings USING (file_id, parameter_name))
GROUP BY ALL
