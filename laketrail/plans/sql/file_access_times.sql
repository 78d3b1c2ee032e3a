WITH kept AS (
  SELECT *, string_split(properties.objectKey || '//', '/') AS pieces
  FROM typed_rows
  WHERE is_platform AND event_time >= timestamp '2023-06-07'
    AND (feed = 'write' OR operation_name = 'ReadFile')
)
SELECT feed, category, operation_name, cluster_id_text AS cluster_id, uri,
  coalesce(properties.accountName, pieces[2]) AS storage_account_name,
  pieces[3] AS container,
  regexp_extract(uri, '(?s)^(.*?)(/_delta|/part-)', 1) AS table_url_prefix,
  list_sort(list(DISTINCT event_time)) AS access_times
FROM kept
GROUP BY ALL
