-- Pending jobs whose address is NULL or blank.
SELECT m.job_id, m.job_name,
       CASE WHEN m.job_alert_send_email IS NULL THEN 'missing' ELSE 'empty' END AS address_state,
       p.n AS failure_count
FROM monitored_jobs m
JOIN (SELECT job_id, count(*) AS n FROM failure_log WHERE NOT has_email_been_sent_to_operator
      GROUP BY job_id) p USING (job_id)
WHERE m.job_alert_send_email IS NULL OR trim(regexp_replace(m.job_alert_send_email, '\s', '', 'g')) = ''
