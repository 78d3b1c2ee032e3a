SELECT 'table_without_location' AS defect, count(*) AS n_checked,
  count(*) FILTER (location IS NULL OR location = '') AS n_found
FROM inventory_locations
UNION ALL
SELECT 'location_does_not_parse', count(*), count(*) FILTER (location <> '' AND NOT matchable)
FROM inventory_locations
UNION ALL
SELECT 'successful_run_without_cluster_id', count(*), count(*) - count(cluster_id)
FROM successful_runs
UNION ALL
SELECT 'successful_run_without_job_id', count(*), count(*) - count(job_id) FROM successful_runs
