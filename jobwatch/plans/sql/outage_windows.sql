-- Adjoining hours whose failures exceed the expected number by three standard deviations.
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
hours AS (
  SELECT date_trunc('hour', run_end) AS h, count(*) AS n, count(*) FILTER (run_status = 0) AS f,
         count(DISTINCT job_id_guid) FILTER (run_status = 0) AS jobs
  FROM outcomes GROUP BY 1),
usual AS (SELECT sum(f) / sum(n) AS p FROM hours),
disturbed AS (
  SELECT h, n, f, h - to_hours(row_number() OVER (ORDER BY h)) AS island
  FROM hours, usual WHERE f > n * p + 3 * sqrt(n * p * (1 - p)) AND jobs >= 2)
SELECT min(h) AS outage_start, max(h) + INTERVAL 1 HOUR AS outage_end,
       CAST(sum(n) AS BIGINT) AS runs, CAST(sum(f) AS BIGINT) AS failed_runs,
       (SELECT count(DISTINCT job_id_guid) FROM outcomes o
        WHERE run_status = 0 AND run_end >= min(d.h) AND run_end < max(d.h) + INTERVAL 1 HOUR) AS failed_jobs
FROM disturbed d GROUP BY island
