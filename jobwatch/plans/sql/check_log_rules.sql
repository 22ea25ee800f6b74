-- Violations in the failure log.
WITH f AS (SELECT *, CAST(job_failure_id AS VARCHAR) AS k FROM failure_log)
SELECT DISTINCT * FROM (
  SELECT k AS key, 'foreign_key' AS rule, 'job_id' AS "column" FROM f
    WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM monitored_jobs)
  UNION ALL SELECT k, 'length', 'job_failure_step_name' FROM f WHERE length(job_failure_step_name) > 250
  UNION ALL SELECT k, 'duplicate_key', 'instance_id' FROM f
            WHERE instance_id IN (SELECT instance_id FROM failure_log GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT k, 'not_null', c FROM (
    SELECT k, unnest([
      CASE WHEN job_failure_id IS NULL THEN 'job_failure_id' END,
      CASE WHEN job_id IS NULL THEN 'job_id' END,
      CASE WHEN instance_id IS NULL THEN 'instance_id' END,
      CASE WHEN job_start_time IS NULL THEN 'job_start_time' END,
      CASE WHEN job_failure_time IS NULL THEN 'job_failure_time' END,
      CASE WHEN job_failure_step_number IS NULL THEN 'job_failure_step_number' END,
      CASE WHEN job_failure_step_name IS NULL THEN 'job_failure_step_name' END,
      CASE WHEN job_failure_message IS NULL THEN 'job_failure_message' END,
      CASE WHEN job_step_failure_message IS NULL THEN 'job_step_failure_message' END,
      CASE WHEN job_step_severity IS NULL THEN 'job_step_severity' END,
      CASE WHEN job_step_message_id IS NULL THEN 'job_step_message_id' END,
      CASE WHEN retries_attempted IS NULL THEN 'retries_attempted' END,
      CASE WHEN has_email_been_sent_to_operator IS NULL THEN 'has_email_been_sent_to_operator' END]) AS c
    FROM f) WHERE c IS NOT NULL)
