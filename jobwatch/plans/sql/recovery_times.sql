-- For every failed outcome, the job's next successful outcome.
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
, nxt AS (
  SELECT f.instance_id, f.job_id_guid, s.instance_id AS sid, s.run_end AS send, f.run_end AS fend,
         row_number() OVER (PARTITION BY f.instance_id ORDER BY s.run_start, s.instance_id) AS rn
  FROM outcomes f LEFT JOIN outcomes s
    ON s.job_id_guid = f.job_id_guid AND s.run_status = 1 AND s.run_start > f.run_start
  WHERE f.run_status = 0)
SELECT instance_id, job_id_guid, sid AS recovered_instance_id,
       CAST(date_diff('second', fend, send) AS BIGINT) AS recovery_seconds
FROM nxt WHERE rn = 1
