-- The twenty jobs with the most failed outcomes.
WITH h AS (SELECT DISTINCT * FROM job_history),
counts AS (SELECT lower(trim(job_id)) AS job_id_guid, count(*) AS failed FROM h
           WHERE step_id = 0 AND run_status = 0 GROUP BY 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY failed DESC, job_id_guid) AS INTEGER) AS rank, * FROM counts)
SELECT t.rank, t.job_id_guid, t.failed, c.name AS job_name
FROM top t LEFT JOIN job_catalog c ON lower(trim(c.job_id)) = t.job_id_guid
WHERE t.rank <= 20
