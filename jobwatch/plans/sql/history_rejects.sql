-- Failed rows of unknown jobs in the lookback, and failed rows with invalid dates.
WITH h AS (SELECT DISTINCT * FROM job_history WHERE run_status = 0),
d AS (
  SELECT h.*, lower(trim(job_id)) AS g,
         CASE WHEN run_date BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') END AS midnight,
         CAST((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100 AS BIGINT) AS time_s
  FROM h),
known AS (SELECT lower(trim(job_id)) AS g FROM job_catalog UNION SELECT lower(trim(job_id_guid)) FROM monitored_jobs)
SELECT instance_id, g AS job_id_guid, 'unknown_job' AS reason FROM d
WHERE midnight IS NOT NULL AND midnight + to_seconds(time_s) > TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 1440 MINUTE
  AND g NOT IN (SELECT g FROM known)
UNION ALL
SELECT instance_id, g, 'bad_date' FROM d WHERE midnight IS NULL
