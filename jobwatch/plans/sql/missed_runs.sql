-- Gaps of enabled jobs longer than 1.5 times their median gap before 2026-03-01.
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
starts AS (
  SELECT DISTINCT c.job_id, o.run_start AS s FROM outcomes o JOIN job_catalog c ON lower(trim(c.job_id)) = o.job_id_guid
  WHERE c.enabled AND o.run_start < TIMESTAMP '2026-03-01'),
gaps AS (
  SELECT job_id, s AS last_start, lead(s) OVER (PARTITION BY job_id ORDER BY s) AS next_start,
         CAST(epoch(COALESCE(next_start, TIMESTAMP '2026-03-01')) - epoch(last_start) AS BIGINT) AS gap
  FROM starts),
usual AS (
  SELECT job_id, list_sort(list(gap))[CAST(ceil(count(*) / 2.0) AS INT)] AS interval_seconds
  FROM gaps WHERE next_start IS NOT NULL GROUP BY job_id HAVING count(*) >= 3)
SELECT job_id, last_start, next_start, interval_seconds,
       (2 * gap + interval_seconds) // (2 * interval_seconds) - 1 AS missed
FROM gaps JOIN usual USING (job_id) WHERE gap > 1.5 * interval_seconds
