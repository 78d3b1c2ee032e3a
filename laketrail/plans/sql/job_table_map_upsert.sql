WITH loads AS (
  SELECT job_id, table_id, access_mode,
    CASE WHEN processing_time < timestamp '2023-06-14' THEN 1
      WHEN processing_time < timestamp '2023-06-18' THEN 2 ELSE 3 END AS load
  FROM table_rows JOIN job_clusters USING (cluster_id)
)
SELECT job_table_map.*, min(load) AS first_load, max(load) AS last_load
FROM job_table_map JOIN loads USING (job_id, table_id, access_mode)
GROUP BY ALL
