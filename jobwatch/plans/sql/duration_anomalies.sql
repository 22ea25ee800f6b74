-- Successful outcomes more than three population deviations above the job's mean.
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
, succ AS (SELECT * FROM outcomes WHERE run_status = 1 AND dur_s IS NOT NULL),
st AS (SELECT job_id_guid, count(*) AS n, avg(dur_s) AS m, stddev_pop(dur_s) AS sd FROM succ GROUP BY 1)
SELECT s.instance_id, s.job_id_guid, s.dur_s AS duration_seconds, (s.dur_s - st.m) / st.sd AS z
FROM succ s JOIN st USING (job_id_guid)
WHERE st.n >= 10 AND st.sd > 0 AND (s.dur_s - st.m) / st.sd > 3
