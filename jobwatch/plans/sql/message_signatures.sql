-- Failed-step messages grouped by signature.
WITH h AS (SELECT DISTINCT * FROM job_history)
SELECT trim(regexp_replace(regexp_replace(lower(message), '[0-9]+', '#', 'g'), '\s+', ' ', 'g')) AS signature,
       count(*) AS failures, count(DISTINCT lower(trim(job_id))) AS jobs
FROM h WHERE step_id > 0 AND run_status = 0 AND message IS NOT NULL GROUP BY 1
