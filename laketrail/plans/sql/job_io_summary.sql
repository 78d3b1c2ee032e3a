WITH latest AS (
  SELECT job_id, run_name AS job_name, creator_user_name AS owner, workspace
  FROM job_runs
  QUALIFY 1 = row_number() OVER (
    PARTITION BY job_id
    ORDER BY start_time DESC NULLS LAST, run_id DESC, run_name DESC NULLS LAST,
      creator_user_name DESC NULLS LAST, workspace DESC NULLS LAST)
), named AS (
  SELECT *, database_name || '.' || table_name AS name FROM job_table_map
)
SELECT job_id, job_name, owner, workspace,
  coalesce(list(name ORDER BY table_id) FILTER (access_mode = 'READ'), []) AS input_tables,
  coalesce(list(name ORDER BY table_id) FILTER (access_mode = 'WRITE'), []) AS output_tables
FROM named JOIN latest USING (job_id)
GROUP BY ALL
