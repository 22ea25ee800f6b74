-- Pending failures per dimension job: count, oldest failure, whole hours waited by 2026-03-01.
SELECT m.job_id, m.job_name, m.job_alert_send_email, p.pending, p.oldest_failure,
       date_sub('hour', p.oldest_failure, TIMESTAMP '2026-03-01 00:00:00') AS hours_pending
FROM monitored_jobs m
JOIN (SELECT job_id, count(*) AS pending, min(job_failure_time) AS oldest_failure
      FROM failure_log WHERE NOT has_email_been_sent_to_operator GROUP BY job_id) p USING (job_id)
