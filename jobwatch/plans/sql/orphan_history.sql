-- History of GUIDs neither the catalog nor the dimension knows.
WITH h AS (SELECT DISTINCT * FROM job_history),
o AS (
  SELECT h.*, lower(trim(job_id)) AS g,
         CASE WHEN run_date BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') END
           + to_seconds(CAST((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100 AS BIGINT)) AS st
  FROM h
  WHERE lower(trim(job_id)) NOT IN (SELECT lower(trim(job_id)) FROM job_catalog)
    AND lower(trim(job_id)) NOT IN (SELECT lower(trim(job_id_guid)) FROM monitored_jobs))
SELECT g AS job_id_guid, count(*) AS rows,
       count(*) FILTER (WHERE step_id = 0 AND run_status = 0) AS failed_outcomes,
       min(st) AS first_start, max(st) AS last_start
FROM o GROUP BY 1
