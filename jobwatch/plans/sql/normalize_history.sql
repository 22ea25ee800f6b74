-- Every distinct history row decoded and labelled.
WITH h AS (SELECT DISTINCT * FROM job_history),
d AS (
  SELECT h.*,
         CASE WHEN run_date BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') END AS midnight,
         CAST((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100 AS BIGINT) AS time_s,
         CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS dur_s
  FROM h)
SELECT instance_id, lower(trim(job_id)) AS job_id_guid,
       midnight + to_seconds(time_s) AS job_start_time,
       midnight + to_seconds(time_s + COALESCE(dur_s, 0)) AS job_failure_time,
       COALESCE(message, '') AS failure_message, step_id AS job_failure_step_number,
       sql_severity AS job_step_severity, retries_attempted, step_name, sql_message_id, run_status,
       CASE run_status WHEN 0 THEN 'Failure' WHEN 1 THEN 'Success' WHEN 2 THEN 'Retry'
                       WHEN 3 THEN 'Canceled' ELSE 'Unknown' END AS job_status,
       dur_s AS duration_seconds
FROM d
