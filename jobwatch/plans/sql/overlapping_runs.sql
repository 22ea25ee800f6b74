-- Pairs of outcomes of one job whose [start, end) intervals overlap.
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
SELECT a.job_id_guid, a.instance_id AS first_instance, b.instance_id AS second_instance,
       CAST(date_diff('second', greatest(a.run_start, b.run_start), least(a.run_end, b.run_end)) AS BIGINT) AS overlap_seconds
FROM outcomes a JOIN outcomes b
  ON a.job_id_guid = b.job_id_guid AND a.instance_id < b.instance_id
 AND a.run_start < b.run_end AND b.run_start < a.run_end
WHERE a.run_end > a.run_start AND b.run_end > b.run_start
