-- Violations in the job dimension.
WITH m AS (SELECT *, CAST(job_id AS VARCHAR) AS k FROM monitored_jobs)
SELECT DISTINCT * FROM (
  SELECT k AS key, 'not_null' AS rule, 'job_id_guid' AS "column" FROM m WHERE job_id_guid IS NULL
  UNION ALL SELECT k, 'not_null', 'job_name' FROM m WHERE job_name IS NULL
  UNION ALL SELECT k, 'not_null', 'job_create_datetime' FROM m WHERE job_create_datetime IS NULL
  UNION ALL SELECT k, 'not_null', 'job_last_modified_datetime' FROM m WHERE job_last_modified_datetime IS NULL
  UNION ALL SELECT k, 'not_null', 'job_category_name' FROM m WHERE job_category_name IS NULL
  UNION ALL SELECT k, 'not_null', 'is_enabled' FROM m WHERE is_enabled IS NULL
  UNION ALL SELECT k, 'not_null', 'is_deleted' FROM m WHERE is_deleted IS NULL
  UNION ALL SELECT k, 'length', 'job_name' FROM m WHERE length(job_name) > 128
  UNION ALL SELECT k, 'length', 'job_category_name' FROM m WHERE length(job_category_name) > 100
  UNION ALL SELECT k, 'length', 'job_alert_send_sms' FROM m WHERE length(job_alert_send_sms) > 4000
  UNION ALL SELECT k, 'length', 'job_alert_send_email' FROM m WHERE length(job_alert_send_email) > 4000
  UNION ALL SELECT k, 'length', 'job_alert_ticket_register' FROM m WHERE length(job_alert_ticket_register) > 4000
  UNION ALL SELECT k, 'duplicate_key', 'job_id_guid' FROM m
            WHERE lower(trim(job_id_guid)) IN (SELECT lower(trim(job_id_guid)) FROM monitored_jobs
                                               GROUP BY 1 HAVING count(*) > 1))
