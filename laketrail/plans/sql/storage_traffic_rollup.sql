SELECT
  CASE grouping(storage_account, storage_container, event_date)
    WHEN 0 THEN 'day' WHEN 1 THEN 'container' WHEN 3 THEN 'account' ELSE 'total' END AS level,
  storage_account, storage_container, event_date,
  count(*) AS n_requests, count(*) FILTER (status_code >= 400) AS n_failed,
  coalesce(sum(response_body_size), 0)::bigint AS bytes_out,
  coalesce(sum(request_body_size), 0)::bigint AS bytes_in
FROM located_rows
GROUP BY ROLLUP (storage_account, storage_container, event_date)
