WITH found AS (
  SELECT table_id, count(DISTINCT job_id) AS n_jobs, [
    CASE WHEN location_kind IN ('none', 'unresolved') THEN 'no_storage_location' END,
    CASE WHEN table_id IN (SELECT unnest([table_id, other_table_id]) FROM overlapping_locations)
      THEN 'overlapping_location' END,
    CASE WHEN count(*) FILTER (access_mode = 'WRITE') > 1 THEN 'several_writer_jobs' END,
    CASE WHEN table_id IN (SELECT table_id FROM non_job_table_clients WHERE feed = 'write')
      THEN 'non_job_writer' END
  ] AS checks
  FROM resolved_locations LEFT JOIN job_table_map USING (table_id)
  GROUP BY table_id, location_kind
)
SELECT table_id, n_jobs, [name FOR name IN checks IF name IS NOT NULL] AS obstacles,
  list_count(checks) = 0 AS ready
FROM found
