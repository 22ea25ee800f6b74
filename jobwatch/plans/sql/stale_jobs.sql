-- Enabled catalog jobs without an outcome starting in the week before 2026-03-01.
WITH h AS (SELECT DISTINCT * FROM job_history),
d AS (
  SELECT h.*, lower(trim(job_id)) AS job_id_guid,
         CASE WHEN run_date BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') END AS midnight,
         CAST((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100 AS BIGINT) AS time_s,
         CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS dur_s
  FROM h),
runs AS (
  SELECT d.*, midnight + to_seconds(time_s) AS run_start,
         midnight + to_seconds(time_s + COALESCE(dur_s, 0)) AS run_end
  FROM d WHERE midnight IS NOT NULL),
outcomes AS (SELECT * FROM runs WHERE step_id = 0)
SELECT lower(trim(c.job_id)) AS job_id_guid, c.name, l.last_start
FROM job_catalog c
LEFT JOIN (SELECT job_id_guid, max(run_start) AS last_start,
                  max(CASE WHEN run_start >= TIMESTAMP '2026-02-22 00:00:00' THEN 1 ELSE 0 END) AS recent
           FROM outcomes WHERE run_start < TIMESTAMP '2026-03-01 00:00:00' GROUP BY 1) l
  ON l.job_id_guid = lower(trim(c.job_id))
WHERE c.enabled AND COALESCE(l.recent, 0) = 0
