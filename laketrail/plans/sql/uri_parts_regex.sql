SELECT uri,
  regexp_extract(uri, 'https://(.*?)\.dfs', 1) AS storage_account,
  regexp_extract(uri, 'https?://[^/]+/([^/?&]*)', 1) AS storage_container,
  regexp_extract(uri, 'https?://[^/]+/[^/]+/([^/?&]+(?:/[^/?&]+)*)', 1) AS file_key,
  regexp_extract(file_key, '(.*?)/[^/]*(?:_delta_log|\.[^.]+$)', 1) AS table_path
FROM (SELECT uri FROM split_uris)
