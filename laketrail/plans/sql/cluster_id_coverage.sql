SELECT feed, count(*) AS n_requests, count(cluster_id) AS n_with_cluster
FROM typed_rows WHERE is_platform GROUP BY feed
