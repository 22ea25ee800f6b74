-- Failure rates of each catalog job before and after its last modification.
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
SELECT c.job_id, c.name, c.date_modified,
       count(*) FILTER (run_start < date_modified) AS runs_before,
       count(*) FILTER (run_start < date_modified AND run_status = 0) AS failed_before,
       count(*) FILTER (run_start >= date_modified) AS runs_after,
       count(*) FILTER (run_start >= date_modified AND run_status = 0) AS failed_after,
       failed_before / runs_before AS rate_before, failed_after / runs_after AS rate_after
FROM job_catalog c JOIN outcomes o ON lower(trim(c.job_id)) = o.job_id_guid
GROUP BY ALL HAVING runs_before > 0 AND runs_after > 0
