-- Submissions, distinct jobs and history-bound submissions per day and source.
SELECT CAST(submitted_at AS DATE) AS day, source, count(*)::BIGINT AS submissions,
  count(DISTINCT job_id)::BIGINT AS jobs, count(*) FILTER (WHERE write_db)::BIGINT AS to_history
FROM submissions GROUP BY ALL
