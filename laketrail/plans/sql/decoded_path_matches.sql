WITH decoded AS (
  SELECT storage_account, storage_container, access_mode, table_path AS logged_path,
    try(url_decode(replace(table_path, '+', '%2B'))) AS table_path
  FROM parsed_access
  WHERE regexp_full_match(parsed_access.table_path, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT table_id, logged_path, access_mode, table_path AS decoded_path, count(*) AS n_events
FROM decoded JOIN matchable_tables USING (storage_account, storage_container, table_path)
WHERE table_path <> logged_path
GROUP BY ALL
