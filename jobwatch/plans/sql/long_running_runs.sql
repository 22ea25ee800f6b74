-- Outcomes lasting more than three times the job's median successful duration.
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
, succ AS (SELECT job_id_guid, dur_s FROM outcomes WHERE run_status = 1 AND dur_s IS NOT NULL),
ranked AS (
  SELECT job_id_guid, dur_s, row_number() OVER (PARTITION BY job_id_guid ORDER BY dur_s) AS k,
         count(*) OVER (PARTITION BY job_id_guid) AS n
  FROM succ),
med AS (SELECT job_id_guid, dur_s AS median_seconds FROM ranked WHERE k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT o.instance_id, o.job_id_guid, o.run_status, o.dur_s AS duration_seconds, m.median_seconds
FROM outcomes o JOIN med m USING (job_id_guid)
WHERE o.dur_s IS NOT NULL AND o.dur_s > 3 * m.median_seconds
