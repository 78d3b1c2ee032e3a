-- Each mapped job with the least job of its cycle, or with itself.
SELECT DISTINCT job_id, coalesce(cycle_id, job_id) AS unit_id
FROM job_table_map LEFT JOIN dependency_cycles USING (job_id)
