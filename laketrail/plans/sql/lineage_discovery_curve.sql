SELECT first_access::date AS discovery_date, count(*) AS n_new,
  (sum(count(*)) OVER (ORDER BY first_access::date))::bigint AS n_known,
  n_known / sum(count(*)) OVER () AS share_known
FROM job_table_map
WHERE first_access IS NOT NULL
GROUP BY first_access::date
