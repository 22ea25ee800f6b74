-- Highest failed step per (job, end time) in the lookback.
WITH h AS (SELECT DISTINCT * FROM job_history WHERE run_status = 0),
d AS (
  SELECT h.*,
         CASE WHEN run_date BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') END AS midnight,
         CAST((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100 AS BIGINT) AS time_s,
         CAST(COALESCE((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100, 0) AS BIGINT) AS dur_s
  FROM h),
r AS (SELECT d.*, midnight + to_seconds(time_s) AS st FROM d),
recent AS (
  SELECT instance_id, lower(trim(job_id)) AS job_id_guid, st AS job_start_time,
         st + to_seconds(dur_s) AS job_failure_time, COALESCE(message, '') AS failure_message,
         step_id AS job_failure_step_number, sql_severity AS job_step_severity,
         retries_attempted, step_name, sql_message_id
  FROM r WHERE st > TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 1440 MINUTE)
SELECT instance_id, job_id_guid, job_start_time, job_failure_time, failure_message,
       job_failure_step_number, job_step_severity, retries_attempted, step_name, sql_message_id
FROM (SELECT recent.*, row_number() OVER (PARTITION BY job_id_guid, job_failure_time
             ORDER BY job_failure_step_number DESC, instance_id DESC) AS rn
      FROM recent WHERE job_failure_step_number > 0)
WHERE rn = 1
