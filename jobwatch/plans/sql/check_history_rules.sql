-- Violations in run history.
WITH h AS (SELECT *, CAST(instance_id AS VARCHAR) AS k FROM job_history),
known AS (SELECT lower(trim(job_id)) AS g FROM job_catalog UNION SELECT lower(trim(job_id_guid)) FROM monitored_jobs)
SELECT DISTINCT * FROM (
  SELECT k AS key, 'duplicate_key' AS rule, 'instance_id' AS "column" FROM h GROUP BY k HAVING count(*) > 1
  UNION ALL SELECT k, 'bad_date', 'run_date' FROM h
            WHERE NOT (run_date BETWEEN 10000101 AND 99991231)
               OR try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') IS NULL
  UNION ALL SELECT k, 'bad_time', 'run_time' FROM h
            WHERE run_time < 0 OR run_time // 10000 > 23 OR (run_time // 100) % 100 > 59 OR run_time % 100 > 59
  UNION ALL SELECT k, 'bad_duration', 'run_duration' FROM h
            WHERE run_duration < 0 OR (run_duration // 100) % 100 > 59 OR run_duration % 100 > 59
  UNION ALL SELECT k, 'length', 'step_name' FROM h WHERE length(step_name) > 128
  UNION ALL SELECT k, 'unknown_job', 'job_id' FROM h WHERE lower(trim(job_id)) NOT IN (SELECT g FROM known))
