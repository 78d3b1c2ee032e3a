WITH files AS (
  SELECT row_number() OVER () AS row_no, cluster_id, access_mode,
    lower(storage_account) AS storage_account, lower(storage_container) AS storage_container,
    array_to_string(segments[3:], '/') AS raw_key,
    CASE WHEN regexp_full_match(raw_key, '([^%]|%[0-9A-Fa-f]{2})*')
      THEN try(url_decode(replace(raw_key, '+', '%2B'))) ELSE raw_key END AS file_key
  FROM located_rows
  WHERE is_platform AND access_mode IS NOT NULL
), contained AS (
  SELECT cluster_id, access_mode, table_id
  FROM files JOIN resolved_locations USING (storage_account, storage_container)
  WHERE table_path <> '' AND starts_with(file_key, table_path || '/')
  QUALIFY rank() OVER (PARTITION BY row_no ORDER BY length(table_path) DESC) = 1
)
SELECT job_id, table_id, access_mode, count(*) AS n_events, count(n_clusters) > 0 AS in_plain_map
FROM contained JOIN job_clusters USING (cluster_id)
LEFT JOIN job_table_map USING (job_id, table_id, access_mode)
GROUP BY ALL
