WITH RECURSIVE neighbours AS MATERIALIZED (
  SELECT DISTINCT one.job_id, other.job_id AS next_job_id
  FROM job_table_map AS one JOIN job_table_map AS other USING (table_id)
), least_known(job_id, group_id) USING KEY (job_id) AS (
  SELECT DISTINCT job_id, job_id FROM neighbours
  UNION ALL
  SELECT next_job_id, min(least_known.group_id)
  FROM least_known JOIN neighbours USING (job_id)
  JOIN recurring.least_known AS so_far ON so_far.job_id = next_job_id
  WHERE least_known.group_id < so_far.group_id
  GROUP BY next_job_id
), members AS (
  SELECT 'job' AS node_type, job_id AS node_id, group_id FROM least_known
  UNION ALL
  SELECT DISTINCT 'table', table_id, group_id FROM job_table_map JOIN least_known USING (job_id)
)
SELECT *,
  count(*) FILTER (node_type = 'job') OVER (PARTITION BY group_id) AS n_jobs,
  count(*) FILTER (node_type = 'table') OVER (PARTITION BY group_id) AS n_tables
FROM members
