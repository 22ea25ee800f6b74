-- Peak number of outcomes running at one instant, per clock hour.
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
, live AS (SELECT run_start, run_end FROM outcomes WHERE run_end > run_start),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', (SELECT min(run_start) FROM live)),
                                date_trunc('hour', (SELECT max(run_end) FROM live) - INTERVAL 1 SECOND),
                                INTERVAL 1 HOUR)) AS h),
instants AS (
  SELECT h, h AS t FROM hours
  UNION
  SELECT date_trunc('hour', run_start), run_start FROM live
  UNION
  SELECT date_trunc('hour', run_end), run_end FROM live),
counted AS (
  SELECT i.h, i.t, count(l.run_start) AS c
  FROM instants i LEFT JOIN live l ON l.run_start <= i.t AND i.t < l.run_end
  GROUP BY 1, 2)
SELECT h AS hour_start, max(c) AS peak FROM counted GROUP BY 1 HAVING max(c) >= 1
