-- Failed outcomes by weekday (1 = Monday) and hour of start.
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
SELECT CAST(isodow(run_start) AS INTEGER) AS weekday, CAST(hour(run_start) AS INTEGER) AS hour, count(*) AS failures FROM outcomes WHERE run_status = 0 GROUP BY 1, 2
