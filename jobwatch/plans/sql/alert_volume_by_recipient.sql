-- Digests and failures per routed recipient (default ops@example.net).
WITH pending AS (SELECT * FROM failure_log WHERE NOT has_email_been_sent_to_operator),
total AS (SELECT count(*) AS p FROM pending),
cells AS (
  SELECT f.job_id, f.instance_id, f.job_failure_time,
         '<tr>' || array_to_string(list_transform([
           m.job_name,
           strftime(f.job_start_time, '%b') || ' ' || lpad(CAST(day(f.job_start_time) AS VARCHAR), 2, ' ') || ' '
             || strftime(f.job_start_time, '%Y') || ' '
             || lpad(CAST(CASE WHEN hour(f.job_start_time) % 12 = 0 THEN 12 ELSE hour(f.job_start_time) % 12 END AS VARCHAR), 2, ' ')
             || ':' || strftime(f.job_start_time, '%M') || CASE WHEN hour(f.job_start_time) < 12 THEN 'AM' ELSE 'PM' END,
           strftime(f.job_failure_time, '%b') || ' ' || lpad(CAST(day(f.job_failure_time) AS VARCHAR), 2, ' ') || ' '
             || strftime(f.job_failure_time, '%Y') || ' '
             || lpad(CAST(CASE WHEN hour(f.job_failure_time) % 12 = 0 THEN 12 ELSE hour(f.job_failure_time) % 12 END AS VARCHAR), 2, ' ')
             || ':' || strftime(f.job_failure_time, '%M') || CASE WHEN hour(f.job_failure_time) < 12 THEN 'AM' ELSE 'PM' END,
           f.job_failure_step_name, f.job_failure_message, f.job_step_failure_message
         ], lambda v: '<td valign="top">' || replace(replace(replace(v, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>'),
         '') || '</tr>' AS row_html
  FROM pending f JOIN monitored_jobs m USING (job_id)),
digests AS (
  SELECT job_id, 'Failed Job Alert: SQLPRD-0001' AS subject,
         'At least one failure has occurred on SQLPRD-0001:<html><body><table border=1><tr><th colspan="6" bgcolor="#F29C89" align="left">Total Failed Jobs: '
           || (SELECT p FROM total)
           || '</th></tr><tr><th bgcolor="#F29C89">Job Name</th><th bgcolor="#F29C89">Server Job Start Time</th><th bgcolor="#F29C89">Server Job Failure Time</th><th bgcolor="#F29C89">Failure Step Name</th><th bgcolor="#F29C89">Job Failure Message</th><th bgcolor="#F29C89">Job Step Failure Message</th></tr>'
           || string_agg(row_html, '' ORDER BY job_failure_time, instance_id)
           || '</table></body></html>' AS body,
         count(*) AS failure_count, list(instance_id ORDER BY instance_id) AS instance_ids
  FROM cells GROUP BY job_id)
SELECT COALESCE(m.job_alert_send_email, 'ops@example.net') AS recipients, count(*) AS digests,
       sum(d.failure_count) AS failures
FROM digests d JOIN monitored_jobs m USING (job_id) GROUP BY 1
