SELECT job.owner, wave, list_sort(list(DISTINCT job.job_id)) AS job_ids,
  count(DISTINCT table_id) AS n_tables,
  coalesce(list_sort(list(DISTINCT feeding.owner) FILTER (
    feeding.owner IS NOT NULL AND feeding.owner IS DISTINCT FROM job.owner)), []) AS waits_for_owners
FROM job_io_summary AS job
JOIN job_upgrade_waves USING (job_id)
JOIN job_table_map USING (job_id)
LEFT JOIN job_waits ON reader_job_id = job.job_id
LEFT JOIN job_io_summary AS feeding ON feeding.job_id = writer_job_id
GROUP BY ALL
