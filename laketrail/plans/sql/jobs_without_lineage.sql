SELECT job_id, count(DISTINCT run_id) AS n_runs, max(start_time) AS last_start,
  CASE WHEN count(*) FILTER (result_state = 'SUCCESS') = 0 THEN 'never_succeeded'
    WHEN job_id NOT IN (SELECT job_id FROM job_clusters) THEN 'no_cluster_id'
    WHEN job_id NOT IN (SELECT job_id FROM job_clusters SEMI JOIN parsed_access USING (cluster_id))
      THEN 'no_access_events'
    ELSE 'no_table_match' END AS reason
FROM flat_runs ANTI JOIN job_table_map USING (job_id)
WHERE job_id IS NOT NULL
GROUP BY job_id
