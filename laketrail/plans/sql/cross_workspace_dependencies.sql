WITH placed AS (SELECT * FROM job_table_map JOIN job_io_summary USING (job_id))
SELECT table_id, writer.workspace AS writer_workspace, reader.workspace AS reader_workspace,
  count(DISTINCT writer.job_id) AS n_writer_jobs, count(DISTINCT reader.job_id) AS n_reader_jobs
FROM placed AS writer JOIN placed AS reader USING (table_id)
WHERE writer.access_mode = 'WRITE' AND reader.access_mode = 'READ'
  AND writer_workspace <> reader_workspace
GROUP BY ALL
