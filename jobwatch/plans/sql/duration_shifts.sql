-- The split of each job's successful runs across which most pairs got longer.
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
good AS (
  SELECT job_id_guid, run_start, dur_s AS d,
         row_number() OVER (PARTITION BY job_id_guid ORDER BY run_start, instance_id) AS i,
         count(*) OVER (PARTITION BY job_id_guid) AS n
  FROM outcomes WHERE run_status = 1 AND dur_s IS NOT NULL),
signs AS (
  SELECT a.job_id_guid, a.i, a.n, sum(sign(b.d - a.d)) AS s
  FROM good a JOIN good b USING (job_id_guid) WHERE a.n >= 20 GROUP BY ALL),
splits AS (SELECT job_id_guid, i AS k, n, sum(s) OVER (PARTITION BY job_id_guid ORDER BY i) AS u FROM signs),
shifts AS (
  SELECT job_id_guid, k, n, u FROM splits WHERE u > 0
  QUALIFY row_number() OVER (PARTITION BY job_id_guid ORDER BY u DESC, k) = 1)
SELECT job_id_guid, min(run_start) FILTER (i > k) AS changed_at, k AS runs_before, n - k AS runs_after,
       list_sort(list(d) FILTER (i <= k))[CAST(ceil(k / 2.0) AS INT)] AS median_before,
       list_sort(list(d) FILTER (i > k))[CAST(ceil((n - k) / 2.0) AS INT)] AS median_after,
       least(1.0, 2 * exp(-6.0 * u * u / (CAST(n AS DOUBLE) ** 3 + n ** 2))) AS p_value
FROM good g JOIN shifts USING (job_id_guid, n) GROUP BY job_id_guid, k, n, u
