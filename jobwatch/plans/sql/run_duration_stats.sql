-- Duration statistics of successful outcomes per job.
WITH h AS (SELECT DISTINCT * FROM job_history),
s AS (SELECT lower(trim(job_id)) AS job_id_guid,
             CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS d
      FROM h WHERE step_id = 0 AND run_status = 1 AND run_duration IS NOT NULL)
SELECT job_id_guid, count(*) AS runs, min(d) AS min_seconds, max(d) AS max_seconds, avg(d) AS avg_seconds
FROM s GROUP BY 1
