WITH addresses AS (
  SELECT account_name, feed,
    'abfss://insights-logs-storage' || feed || '@' || log_account || '.dfs.example.windows.net'
      || '/resourceId=/subscriptions/' || subscription_id || '/resourceGroups/' || resource_group
      || '/providers/Microsoft.Storage/storageAccounts/' || account_name || '/blobServices/default/'
      AS feed_url
  FROM (SELECT *, unnest(['read', 'write']) AS feed FROM monitored_accounts)
)
SELECT account_name, addresses.feed, feed_url, count(DISTINCT source_file) AS n_files,
  count(source_file) AS n_rows, max(processing_time) AS last_loaded
FROM addresses
LEFT JOIN log_rows ON log_rows.feed = addresses.feed AND starts_with(source_file, feed_url)
GROUP BY ALL
