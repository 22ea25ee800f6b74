-- Dimension jobs with pending failures.
SELECT job_id, job_name, job_alert_send_email FROM monitored_jobs
WHERE job_id IN (SELECT job_id FROM failure_log WHERE NOT has_email_been_sent_to_operator)
