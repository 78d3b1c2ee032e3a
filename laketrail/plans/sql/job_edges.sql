SELECT writer.job_id AS writer_job_id, reader.job_id AS reader_job_id,
  count(DISTINCT table_id) AS n_tables
FROM job_table_map AS writer JOIN job_table_map AS reader USING (table_id)
WHERE writer.access_mode = 'WRITE' AND reader.access_mode = 'READ' AND writer_job_id <> reader_job_id
GROUP BY ALL
