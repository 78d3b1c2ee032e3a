WITH hours AS (
  SELECT DISTINCT feed, regexp_extract(source_file, '/storageAccounts/([^/]*)/', 1) AS account_name,
    folder_hour
  FROM log_file_lateness
  WHERE account_name <> ''
)
SELECT feed, account_name, earlier.folder_hour + INTERVAL 1 HOUR AS gap_start,
  min(later.folder_hour) AS gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM hours AS earlier JOIN hours AS later USING (feed, account_name)
WHERE later.folder_hour > earlier.folder_hour
GROUP BY feed, account_name, gap_start
HAVING missing_hours > 0
