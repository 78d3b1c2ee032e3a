-- The listing of runs without its nesting.
SELECT *, cluster_instance.cluster_id AS cluster_id, state.result_state AS result_state FROM job_runs
