SELECT feed,
  CASE WHEN NOT is_platform THEN 'other_client' WHEN cluster_id IS NULL THEN 'no_cluster_id'
    WHEN access_mode IS NULL THEN 'other_operation' WHEN table_path IS NULL THEN 'no_table_path'
    WHEN NOT has_job THEN 'no_job' WHEN NOT has_table THEN 'no_table' ELSE 'mapped' END AS outcome,
  count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM flagged_rows
GROUP BY feed, outcome
