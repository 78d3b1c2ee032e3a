-- Each line of the two feeds as JSON, and whether it is an object and a good one.
SELECT *,
  try_cast(line_text AS json) AS record,
  coalesce(json_type(record) = 'OBJECT', false) AS is_object,
  is_object AND coalesce(json_type(record, '$.properties'), 'NULL') IN ('NULL', 'OBJECT') AS is_good
FROM feed_lines
WHERE feed IN ('read', 'write')
