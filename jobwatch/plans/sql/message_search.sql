-- History rows whose message mentions 'timeout', ignoring case.
WITH h AS (SELECT DISTINCT * FROM job_history)
SELECT instance_id, lower(trim(job_id)) AS job_id_guid, step_id, run_status, run_date, message
FROM h WHERE contains(lower(message), 'timeout')
