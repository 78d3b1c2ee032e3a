-- The clusters that any run or task names.
SELECT cluster_id
FROM (SELECT cluster_id FROM flat_runs UNION SELECT unnest(tasks).cluster_id FROM job_runs)
WHERE cluster_id IS NOT NULL
