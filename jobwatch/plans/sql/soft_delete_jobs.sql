-- Dimension rows missing from the catalog become disabled and deleted.
SELECT job_id, job_id_guid, job_name, job_create_datetime, job_last_modified_datetime,
       job_category_name, job_alert_send_sms, job_alert_send_email, job_alert_ticket_register,
       CASE WHEN present THEN is_enabled ELSE false END AS is_enabled,
       CASE WHEN present THEN is_deleted ELSE true END AS is_deleted
FROM (SELECT m.*, lower(trim(m.job_id_guid)) IN (SELECT lower(trim(job_id)) FROM job_catalog) AS present
      FROM monitored_jobs m)
