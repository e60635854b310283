-- Paths delivered two or more times: first delivery, time span, identical contents.
SELECT path, count(*)::BIGINT AS deliveries,
  arg_min(file_id, (arrived_at, file_id)) AS first_file_id,
  min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
  count(DISTINCT content) = 1 AS same_content
FROM upload_files GROUP BY path HAVING count(*) >= 2
