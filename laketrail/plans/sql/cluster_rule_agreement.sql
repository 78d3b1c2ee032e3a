SELECT feed,
  CASE WHEN properties.clientRequestId IS NULL THEN 'no_request_id'
    WHEN cluster_id IS NULL THEN 'no_pattern'
    WHEN cluster_id = cluster_id_prefix THEN 'agree' ELSE 'differ' END AS verdict,
  count(*) AS n_rows,
  count(*) FILTER (cluster_id IN (SELECT cluster_id FROM flat_runs)) AS n_pattern_listed,
  count(*) FILTER (cluster_id_prefix IN (SELECT cluster_id FROM flat_runs)) AS n_prefix_listed
FROM typed_rows
WHERE is_platform
GROUP BY feed, verdict
