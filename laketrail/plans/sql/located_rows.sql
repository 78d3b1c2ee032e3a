-- Every typed row with the parts of its URI and its access mode.
SELECT *,
  CASE operation_name WHEN 'ReadFile' THEN 'READ' WHEN 'AppendFile' THEN 'WRITE' END AS access_mode
FROM typed_rows LEFT JOIN split_uris USING (uri)
