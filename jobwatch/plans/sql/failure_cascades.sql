-- Pairs of jobs: failures of the first that a failure of the second follows within an hour.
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
outcomes AS (SELECT * FROM runs WHERE step_id = 0),
f AS (SELECT job_id_guid AS job, instance_id, CAST(epoch(run_end) AS BIGINT) AS t FROM outcomes WHERE run_status = 0),
totals AS (SELECT job, count(*) AS failures FROM f GROUP BY job)
SELECT a.job AS first_job, b.job AS next_job, count(DISTINCT a.instance_id) AS followed, failures,
       followed / failures AS share
FROM f a JOIN f b ON a.job <> b.job AND b.t > a.t AND b.t <= a.t + 3600 JOIN totals ON totals.job = a.job
GROUP BY a.job, b.job, failures HAVING followed >= 3
