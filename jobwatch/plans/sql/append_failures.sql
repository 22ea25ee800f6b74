-- The failure log after one collection run appended its new rows.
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
  FROM r WHERE st > TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 1440 MINUTE),
steps AS (
  SELECT * FROM (
    SELECT recent.*, row_number() OVER (PARTITION BY job_id_guid, job_failure_time
                     ORDER BY job_failure_step_number DESC, instance_id DESC) AS rn
    FROM recent WHERE job_failure_step_number > 0) WHERE rn = 1),
outcomes AS (SELECT * FROM recent WHERE job_failure_step_number = 0),
best_outcome AS (
  SELECT * FROM (
    SELECT outcomes.*, row_number() OVER (PARTITION BY job_id_guid, job_failure_time
                       ORDER BY instance_id DESC) AS rn
    FROM outcomes) WHERE rn = 1),
dim_guids AS (
  SELECT lower(trim(job_id_guid)) AS g, job_id FROM monitored_jobs
  UNION ALL
  SELECT lower(trim(c.job_id)) AS g,
         (SELECT max(job_id) FROM monitored_jobs)
           + row_number() OVER (ORDER BY lower(trim(c.job_id))) AS job_id
  FROM job_catalog c
  WHERE lower(trim(c.job_id)) NOT IN (SELECT lower(trim(job_id_guid)) FROM monitored_jobs)),
keys AS (SELECT g AS job_id_guid, min(job_id) AS job_id FROM dim_guids GROUP BY g),
job_step AS (
  SELECT s.instance_id, k.job_id, o.job_start_time, s.job_failure_time,
         s.job_failure_step_number, s.step_name AS job_failure_step_name,
         o.failure_message AS job_failure_message, s.failure_message AS job_step_failure_message,
         s.job_step_severity, s.sql_message_id AS job_step_message_id, s.retries_attempted,
         'job_step' AS failure_class
  FROM steps s JOIN best_outcome o USING (job_id_guid, job_failure_time)
  JOIN keys k ON k.job_id_guid = s.job_id_guid),
job_only AS (
  SELECT o.instance_id, k.job_id, o.job_start_time, o.job_failure_time,
         0 AS job_failure_step_number, '' AS job_failure_step_name,
         o.failure_message AS job_failure_message, '' AS job_step_failure_message,
         -1 AS job_step_severity, -1 AS job_step_message_id, 0 AS retries_attempted,
         'job_only' AS failure_class
  FROM outcomes o JOIN keys k ON k.job_id_guid = o.job_id_guid
  WHERE NOT EXISTS (SELECT 1 FROM steps s WHERE s.job_id_guid = o.job_id_guid
                    AND s.job_failure_time = o.job_failure_time)),
step_only AS (
  SELECT s.instance_id, k.job_id, s.job_start_time, s.job_failure_time,
         s.job_failure_step_number, s.step_name AS job_failure_step_name,
         '' AS job_failure_message, s.failure_message AS job_step_failure_message,
         s.job_step_severity, s.sql_message_id AS job_step_message_id, s.retries_attempted,
         'step_only' AS failure_class
  FROM steps s JOIN keys k ON k.job_id_guid = s.job_id_guid
  WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.job_id_guid = s.job_id_guid
                    AND o.job_failure_time = s.job_failure_time)),
candidates AS (SELECT * FROM job_step UNION ALL SELECT * FROM job_only UNION ALL SELECT * FROM step_only)
SELECT * FROM failure_log
UNION ALL
SELECT (SELECT max(job_failure_id) FROM failure_log) + row_number() OVER (ORDER BY instance_id) AS job_failure_id,
       job_id, instance_id, job_start_time, job_failure_time,
       CAST(job_failure_step_number AS SMALLINT), job_failure_step_name,
       job_failure_message, job_step_failure_message, job_step_severity, job_step_message_id,
       retries_attempted, false
FROM candidates WHERE instance_id NOT IN (SELECT instance_id FROM failure_log)
