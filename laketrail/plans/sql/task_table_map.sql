WITH ties AS (
  SELECT DISTINCT job_id, step.task_key, step.cluster_id
  FROM (SELECT job_id, unnest(tasks) AS step FROM flat_runs WHERE result_state = 'SUCCESS')
  WHERE job_id IS NOT NULL
)
SELECT job_id, task_key, table_id, access_mode, count(*) AS n_events,
  count(DISTINCT cluster_id) AS n_clusters
FROM table_access_events JOIN ties USING (cluster_id)
GROUP BY ALL
