WITH dated AS (
  SELECT feed, source_file, event_time,
    try_strptime(
      regexp_extract(source_file, '/y=\d{4}/m=\d\d/d=\d\d/h=\d\d/'), '/y=%Y/m=%m/d=%d/h=%H/'
    ) AS folder_hour
  FROM typed_rows
)
SELECT feed, source_file, folder_hour, count(*) AS n_rows,
  count(*) FILTER (event_time IS NULL) AS n_no_time,
  count(*) FILTER (event_time < folder_hour) AS n_late,
  max((epoch_us(folder_hour) - epoch_us(event_time)) // 1000000) FILTER (event_time < folder_hour)
    AS max_late_seconds
FROM dated
GROUP BY ALL
