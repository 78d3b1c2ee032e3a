SELECT feed, category, operation_name, is_platform, count(*) AS n_requests,
  count(*) FILTER (status_code >= 400) AS n_failed, count(DISTINCT cluster_id) AS n_clusters
FROM typed_rows
GROUP BY ALL
