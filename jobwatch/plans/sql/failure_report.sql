-- Numbered report of every logged failure of a known job, newest first.
SELECT row_number() OVER (ORDER BY f.job_start_time DESC, f.job_failure_time DESC, f.instance_id DESC) AS "RowNumber",
       m.job_name, m.job_category_name, m.is_enabled, m.is_deleted, f.job_failure_step_number,
       f.job_failure_step_name, f.job_start_time, f.job_failure_time, f.job_failure_message,
       f.job_step_failure_message, f.retries_attempted, f.has_email_been_sent_to_operator, f.instance_id
FROM failure_log f JOIN monitored_jobs m USING (job_id)
