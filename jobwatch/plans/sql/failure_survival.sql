-- Product-limit estimate over spells between a job's failures.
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
ordered AS (
  SELECT job_id_guid, run_start, run_status, instance_id,
         row_number() OVER (PARTITION BY job_id_guid ORDER BY run_start, instance_id) AS k,
         max(run_start) OVER (PARTITION BY job_id_guid) AS last_start
  FROM outcomes),
openings AS (
  SELECT *, lead(run_start) OVER (PARTITION BY job_id_guid ORDER BY run_start, instance_id) AS failed_at
  FROM ordered WHERE k = 1 OR run_status = 0),
spells AS (
  SELECT CAST(epoch(COALESCE(failed_at, last_start)) - epoch(run_start) AS BIGINT) // 86400 AS days,
         failed_at IS NOT NULL AS ended FROM openings),
lengths AS (SELECT days, count(*) AS spells, count(*) FILTER (ended) AS failed FROM spells GROUP BY days),
risk AS (SELECT days, CAST(sum(spells) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, failed FROM lengths)
SELECT days, at_risk, failed, product(1 - failed / at_risk) OVER (ORDER BY days) AS survival
FROM risk WHERE failed > 0
