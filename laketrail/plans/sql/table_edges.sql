SELECT source.table_id AS source_table_id, target.table_id AS target_table_id,
  count(DISTINCT job_id) AS n_jobs
FROM job_table_map AS source JOIN job_table_map AS target USING (job_id)
WHERE source.access_mode = 'READ' AND target.access_mode = 'WRITE'
  AND source_table_id <> target_table_id
GROUP BY ALL
