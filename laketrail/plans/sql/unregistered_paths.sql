WITH lost AS (
  SELECT *, row_number() OVER () AS row_no
  FROM parsed_access ANTI JOIN matchable_tables USING (storage_account, storage_container, table_path)
  WHERE table_path <> '' AND storage_container IS NOT NULL
)
SELECT storage_account, storage_container, table_path,
  count(DISTINCT row_no) FILTER (access_mode = 'READ') AS n_reads,
  count(DISTINCT row_no) FILTER (access_mode = 'WRITE') AS n_writes,
  count(DISTINCT job_id) AS n_jobs, max(event_time) AS last_access
FROM lost LEFT JOIN job_clusters USING (cluster_id)
GROUP BY ALL
