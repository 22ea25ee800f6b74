-- Logged failures of disabled or deleted jobs.
SELECT f.job_failure_id, f.job_id, m.job_name, m.is_enabled, m.is_deleted, f.job_failure_time,
       f.has_email_been_sent_to_operator
FROM failure_log f JOIN monitored_jobs m USING (job_id)
WHERE NOT m.is_enabled OR m.is_deleted
