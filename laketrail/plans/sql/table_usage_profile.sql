WITH traffic AS (
  SELECT table_id,
    count(*) FILTER (access_mode = 'READ') AS n_reads,
    count(*) FILTER (access_mode = 'WRITE') AS n_writes,
    max(event_time) FILTER (access_mode = 'READ') AS last_read,
    max(event_time) FILTER (access_mode = 'WRITE') AS last_write
  FROM metastore_inventory LEFT JOIN table_access_events USING (table_id)
  GROUP BY ALL
), jobs AS (
  SELECT table_id,
    count(*) FILTER (access_mode = 'READ') AS n_reader_jobs,
    count(*) FILTER (access_mode = 'WRITE') AS n_writer_jobs
  FROM metastore_inventory LEFT JOIN job_table_map USING (table_id)
  GROUP BY ALL
)
SELECT *,
  CASE WHEN n_reader_jobs + n_writer_jobs = 0 THEN 'no_job' WHEN n_writer_jobs = 0 THEN 'source'
    WHEN n_reader_jobs = 0 THEN 'sink' ELSE 'intermediate' END AS role
FROM traffic JOIN jobs USING (table_id)
