-- Sent flags after marking every rendered (pending, known-job) row.
SELECT job_failure_id, instance_id,
       has_email_been_sent_to_operator OR job_id IN (SELECT job_id FROM monitored_jobs) AS has_email_been_sent_to_operator
FROM failure_log
