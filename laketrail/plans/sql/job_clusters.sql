-- The clusters on which each job succeeded.
SELECT DISTINCT job_id, cluster_id FROM flat_runs
WHERE result_state = 'SUCCESS' AND job_id IS NOT NULL AND cluster_id IS NOT NULL
