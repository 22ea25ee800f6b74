-- Every stored history row with trimmed, lower-cased job GUIDs.
SELECT instance_id, lower(trim(job_id)) AS job_id, step_id, step_name, sql_message_id, sql_severity,
       message, run_status, run_date, run_time, run_duration, retries_attempted
FROM job_history
