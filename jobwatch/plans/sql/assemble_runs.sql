-- Every outcome with counts of the job's steps that started within it.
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
, steps AS (SELECT * FROM runs WHERE step_id > 0)
SELECT o.job_id_guid, o.instance_id, o.run_start, o.run_end, o.run_status,
       count(s.instance_id) AS step_rows,
       count(s.instance_id) FILTER (WHERE s.run_status = 0) AS failed_step_rows,
       count(s.instance_id) FILTER (WHERE s.run_status = 2) AS retry_rows
FROM outcomes o LEFT JOIN steps s
  ON s.job_id_guid = o.job_id_guid AND s.run_start >= o.run_start AND s.run_start <= o.run_end
GROUP BY 1, 2, 3, 4, 5
