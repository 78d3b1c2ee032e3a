SELECT * EXCLUDE (table_url_prefix, moment), date_trunc('hour', moment) AS hour_start,
  table_url_prefix, list(moment ORDER BY moment) AS access_times
FROM (SELECT * EXCLUDE (access_times), unnest(access_times) AS moment FROM file_access_times)
GROUP BY ALL
