-- Jobs with a submission and a part file: seconds from the first submission to the last file.
WITH parts AS (
  SELECT regexp_extract(path, 'spark-result/([^/]*)/', 1) AS jobid, count(*) AS part_files, max(written_at) AS last_written_at
  FROM result_parts GROUP BY 1
), submitted AS (SELECT job_id AS jobid, min(submitted_at) AS submitted_at FROM submissions GROUP BY 1)
SELECT jobid, submitted_at, part_files, last_written_at,
  (epoch_us(last_written_at) - epoch_us(submitted_at)) / 1e6 AS seconds
FROM submitted JOIN parts USING (jobid)
