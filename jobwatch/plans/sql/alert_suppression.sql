-- Each job's first failure, then always the first one at least four hours after the last alert.
WITH RECURSIVE h AS (SELECT DISTINCT * FROM job_history),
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
f AS (
  SELECT job_id_guid, instance_id, run_end, row_number() OVER (PARTITION BY job_id_guid ORDER BY run_end, instance_id) AS k
  FROM outcomes WHERE run_status = 0),
alerts AS (
  SELECT job_id_guid, instance_id, run_end, k FROM f WHERE k = 1
  UNION ALL
  SELECT n.* FROM alerts a, LATERAL (
    SELECT job_id_guid, min_by(instance_id, k), min(run_end), min(k) FROM f
    WHERE f.job_id_guid = a.job_id_guid AND f.run_end >= a.run_end + INTERVAL 4 HOUR GROUP BY job_id_guid) n)
SELECT instance_id, job_id_guid, run_end AS alert_time,
       COALESCE(lead(k) OVER (PARTITION BY job_id_guid ORDER BY k), (SELECT max(k) + 1 FROM f WHERE f.job_id_guid = a.job_id_guid)) - k - 1 AS muted
FROM alerts a
