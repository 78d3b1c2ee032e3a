-- Every located row with whether its cluster has a job and its location a table.
SELECT *,
  EXISTS (SELECT 1 FROM job_clusters AS job WHERE job.cluster_id = request.cluster_id) AS has_job,
  EXISTS (
    SELECT 1 FROM matchable_tables AS known
    WHERE known.storage_account = request.storage_account
      AND known.storage_container = request.storage_container
      AND known.table_path = request.table_path
  ) AS has_table
FROM located_rows AS request
