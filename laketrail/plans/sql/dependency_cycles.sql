WITH RECURSIVE paths(job_id, reached) AS (
  SELECT writer_job_id, reader_job_id FROM job_edges
  UNION
  SELECT job_id, reader_job_id FROM paths JOIN job_edges ON writer_job_id = reached
)
SELECT there.job_id, min(there.reached) AS cycle_id, count(*) AS cycle_size
FROM paths AS there JOIN paths AS back ON back.job_id = there.reached AND back.reached = there.job_id
GROUP BY ALL
