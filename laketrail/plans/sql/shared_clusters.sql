SELECT cluster_id, list_sort(list(DISTINCT job_id)) AS job_ids, count(DISTINCT run_id) AS n_runs,
  (SELECT count(*) FROM parsed_access WHERE parsed_access.cluster_id = run.cluster_id) AS n_events
FROM successful_runs AS run
WHERE job_id IS NOT NULL AND cluster_id IS NOT NULL
GROUP BY cluster_id
HAVING count(DISTINCT job_id) > 1
