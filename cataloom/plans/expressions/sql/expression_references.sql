SELECT kind, object_id,
       lower(CASE WHEN earlier[1] = '''' THEN replace(earlier[2:-2], '''''', '''')
                  WHEN regexp_full_match(earlier, '[\w.]*\w') THEN regexp_extract(earlier, '\w+\z') END)
           AS ref_table,
       lower(replace(token[2:-2], ']]', ']')) AS ref_name, file_id, count(*) AS mentions
FROM (SELECT *, lag(token) OVER (PARTITION BY kind, object_id ORDER BY place) AS earlier FROM $formula_tokens)
WHERE regexp_full_match(token, '\[(?:[^\]]|\]\])*\]')
GROUP BY ALL
