-- Retried step rows that recovered or still failed, per job.
WITH h AS (SELECT DISTINCT * FROM job_history)
SELECT lower(trim(job_id)) AS job_id_guid,
       count(*) FILTER (WHERE run_status = 1) AS recovered,
       count(*) FILTER (WHERE run_status = 0) AS failed_after_retry,
       count(*) AS retry_rows, CAST(sum(retries_attempted) AS BIGINT) AS total_retries
FROM h WHERE step_id > 0 AND retries_attempted > 0 GROUP BY 1
