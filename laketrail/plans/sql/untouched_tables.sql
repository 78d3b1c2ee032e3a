SELECT table_id, database_name, table_name, location,
  CASE WHEN coalesce(location, '') = '' THEN 'no_location'
    WHEN NOT matchable THEN 'unmatchable_location'
    WHEN storage_account NOT IN (SELECT account_name FROM monitored_accounts)
      THEN 'unmonitored_account'
    ELSE 'no_matched_access' END AS reason
FROM inventory_locations ANTI JOIN table_access_events USING (table_id)
