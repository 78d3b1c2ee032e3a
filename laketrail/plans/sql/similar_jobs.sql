WITH inputs AS (
  SELECT job_id, list(table_id) AS ids FROM job_table_map WHERE access_mode = 'READ' GROUP BY ALL
)
SELECT a.job_id AS job_a, b.job_id AS job_b, len(list_intersect(a.ids, b.ids)) AS n_shared,
  len(list_distinct(a.ids || b.ids)) AS n_union, n_shared / n_union AS similarity
FROM inputs AS a JOIN inputs AS b ON a.job_id < b.job_id
WHERE n_shared >= 2 AND similarity >= 0.5
