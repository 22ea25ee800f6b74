-- Longest and current streaks of failed outcomes per job.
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
, ordered AS (
  SELECT job_id_guid, instance_id, run_start, run_status = 0 AS fail,
         row_number() OVER (PARTITION BY job_id_guid ORDER BY run_start, instance_id) AS rn,
         row_number() OVER (PARTITION BY job_id_guid, run_status = 0 ORDER BY run_start, instance_id) AS rk,
         count(*) OVER (PARTITION BY job_id_guid) AS n
  FROM outcomes),
streaks AS (
  SELECT job_id_guid, rn - rk AS island, count(*) AS len, min(run_start) AS s, max(rn) AS last_rn, max(n) AS n
  FROM ordered WHERE fail GROUP BY 1, 2),
best AS (
  SELECT job_id_guid, len, s FROM (
    SELECT streaks.*, row_number() OVER (PARTITION BY job_id_guid ORDER BY len DESC, s) AS r FROM streaks)
  WHERE r = 1)
SELECT j.job_id_guid, CAST(COALESCE(b.len, 0) AS BIGINT) AS longest_streak, b.s AS streak_start,
       CAST(COALESCE((SELECT max(len) FROM streaks t WHERE t.job_id_guid = j.job_id_guid AND t.last_rn = t.n), 0) AS BIGINT) AS current_streak
FROM (SELECT DISTINCT job_id_guid FROM outcomes) j LEFT JOIN best b USING (job_id_guid)
