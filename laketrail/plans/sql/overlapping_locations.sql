SELECT one.table_id, other.table_id AS other_table_id,
  CASE WHEN one.table_path = other.table_path THEN 'same' ELSE 'contains' END AS relation
FROM resolved_locations AS one
JOIN resolved_locations AS other USING (storage_account, storage_container)
WHERE CASE WHEN relation = 'same' THEN one.table_id < other.table_id
  ELSE one.table_path = '' OR starts_with(other.table_path, one.table_path || '/') END
