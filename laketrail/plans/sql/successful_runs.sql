SELECT job_id, cluster_id, start_time, run_name, run_id, result_state, creator_user_name, task,
  trigger, format, workspace
FROM flat_runs
WHERE result_state = 'SUCCESS'
