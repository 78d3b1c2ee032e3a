WITH RECURSIVE paths(table_id, downstream_table_id, hops) USING KEY (table_id, downstream_table_id) AS (
  SELECT source_table_id, target_table_id, 1 FROM table_edges
  UNION ALL
  SELECT DISTINCT paths.table_id, target_table_id, paths.hops + 1
  FROM paths JOIN table_edges ON source_table_id = paths.downstream_table_id
  ANTI JOIN recurring.paths AS seen
    ON seen.table_id = paths.table_id AND seen.downstream_table_id = target_table_id
)
SELECT * FROM paths WHERE table_id <> downstream_table_id
