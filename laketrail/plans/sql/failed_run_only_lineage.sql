WITH ties AS (
  SELECT DISTINCT job_id, cluster_id
  FROM flat_runs WHERE result_state <> 'SUCCESS' AND job_id IS NOT NULL
)
SELECT job_id, table_id, access_mode, count(*) AS n_events, count(DISTINCT cluster_id) AS n_clusters,
  max(event_time) AS last_access
FROM table_access_events JOIN ties USING (cluster_id)
ANTI JOIN job_table_map USING (job_id, table_id, access_mode)
GROUP BY ALL
