WITH RECURSIVE inputs AS MATERIALIZED (
  SELECT job_id, table_id FROM job_table_map WHERE access_mode = 'READ'
), subsets(job_id, table_ids) AS (
  SELECT job_id, [table_id] FROM inputs
  UNION ALL
  SELECT job_id, list_append(table_ids, table_id)
  FROM subsets JOIN inputs USING (job_id)
  WHERE table_id > table_ids[-1] AND len(table_ids) < 4
)
SELECT table_ids, len(table_ids)::int AS set_size, count(*) AS n_jobs
FROM subsets
WHERE set_size >= 2
GROUP BY ALL
HAVING n_jobs >= 3
